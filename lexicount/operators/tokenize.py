"""Token-level operators over a corpus DataFrame with ``doc`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.tokens import nonempty_words, split_tokens, strip_non_letters


def raw_tokens(corpus: DataFrame, profile: str = "index", keys: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line: the ``keys`` columns and ``raw_tokens``, the unstripped tokens in order."""
    return corpus.select(*keys, split_tokens(F.col("text"), profile).alias("raw_tokens"))


def tokens(corpus: DataFrame, profile: str = "index", keys: tuple[str, ...] | None = None) -> DataFrame:
    """One ``(doc, word)`` row per token occurrence; ``word`` may be ``""``.

    The result is a multiset.  ``explode`` runs as a ``Generate`` node inside
    the scan's codegen stage, and stripping happens on the exploded column so
    it stays a plain (codegen) ``regexp_replace`` rather than a lambda.  The
    columns carried along are ``keys``, by default ``doc`` when the corpus
    has one (a corpus without it gives ``word`` rows only).
    """
    if keys is None:
        keys = ("doc",) if "doc" in corpus.columns else ()
    exploded = corpus.select(*keys, F.explode(split_tokens(F.col("text"), profile)).alias("raw"))
    return exploded.select(*keys, strip_non_letters(F.col("raw")).alias("word"))


def words(corpus: DataFrame, profile: str = "index", keys: tuple[str, ...] | None = None) -> DataFrame:
    """Token occurrences without the empty word, as ``tokens`` gives them otherwise.

    Built from :func:`~lexicount.functions.tokens.nonempty_words`: the line is
    cleaned once and its runs of letters exploded, so no expression runs per
    token and the empty word never appears.
    """
    if keys is None:
        keys = ("doc",) if "doc" in corpus.columns else ()
    return corpus.select(*keys, F.explode(nonempty_words(F.col("text"), profile)).alias("word"))


def raw_token_words(corpus: DataFrame, profile: str = "index") -> DataFrame:
    """Every distinct raw token with the word it strips to and its occurrence count ``n``.

    Counting happens on the raw token, and stripping once per distinct token
    after the aggregate rather than once per occurrence.
    """
    exploded = corpus.select(F.explode(split_tokens(F.col("text"), profile)).alias("raw_token"))
    counts = exploded.groupBy("raw_token").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("raw_token", strip_non_letters(F.col("raw_token")).alias("word"), "n")
