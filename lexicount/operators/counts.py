"""Counting operators: word totals, term frequencies, vocabulary sizes.

Every aggregate here is combinable (count, sum, min, max), so Spark computes a
partial aggregate in each map task before the shuffle.  A word such as ``the``
that appears in every line therefore ships one partial count per task, not one
row per occurrence, and a document holding a large share of the corpus ships
one partial row per task as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.functions.tokens import count_empty_tokens, count_tokens, nonempty_words
from lexicount.operators.tokenize import tokens, words


def drop_empty_words(df: DataFrame) -> DataFrame:
    """Remove rows whose ``word`` is ``""``."""
    return df.where(F.col("word") != "")


def word_counts(token_rows: DataFrame) -> DataFrame:
    """``(word, n)``: occurrences of each word, as given (empty word included if present)."""
    return token_rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def keep_frequent(counts: DataFrame, min_count: int = 4000) -> DataFrame:
    """Words whose total ``n`` is at least ``min_count`` (inclusive)."""
    return counts.where(F.col("n") >= F.lit(min_count))


def keep_infrequent(counts: DataFrame, max_count: int = 4000) -> DataFrame:
    """Words whose total ``n`` is at most ``max_count`` (inclusive)."""
    return counts.where(F.col("n") <= F.lit(max_count))


def stop_words(corpus: DataFrame, min_count: int = 4000, profile: str = "stopword") -> DataFrame:
    """``(word, n)`` for every non-empty word occurring at least ``min_count`` times.

    The corpus needs only a ``text`` column.  The threshold is a ``HAVING`` on the final total, after the partial counts
    of all tasks are summed, so the rows do not depend on how the input is
    split.
    """
    return keep_frequent(word_counts(words(corpus, profile, keys=())), min_count)


def term_frequencies(token_rows: DataFrame) -> DataFrame:
    """``(word, doc, tf)`` for every non-empty word and each document containing it."""
    return drop_empty_words(token_rows).groupBy("word", "doc").agg(F.count(F.lit(1)).alias("tf"))


def document_frequencies(tf: DataFrame) -> DataFrame:
    """``(word, n_docs, n)`` from term frequencies: documents containing a word and its total."""
    return tf.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("tf").cast("long").alias("n"),
    )


def merge_word_counts(batches: DataFrame) -> DataFrame:
    """Merge per-batch ``(batch_id, word, n)`` counts into one ``(word, n)`` total per word.

    Rows equal in ``(batch_id, word)`` are copies of one count (a batch
    delivered twice) and count once.  The dedup shuffles on the pair, which is
    evenly spread; the merge then sums per word with a map-side partial sum,
    so a word present in every batch costs one partial row per task.  The
    empty word is dropped before anything is shuffled.
    """
    distinct = (
        batches.where(F.col("word") != "")
        .select("batch_id", "word", "n")
        .dropDuplicates(["batch_id", "word"])
    )
    return distinct.groupBy("word").agg(F.sum("n").cast("long").alias("n"))


def vocabulary_size(token_rows: DataFrame, count_empty: bool = True) -> DataFrame:
    """``(doc, n_distinct)``: distinct words per document.

    With ``count_empty`` the empty word counts as one word when a token strips
    to it; documents without tokens have no row.  The distinct step shuffles on
    ``(doc, word)`` rather than ``doc`` alone (which ``count(DISTINCT word)``
    would do), so one very large document spreads over every task; the second
    step counts per document with a map-side partial count.
    """
    if not count_empty:
        token_rows = drop_empty_words(token_rows)
    pairs = token_rows.select("doc", "word").distinct()
    return pairs.groupBy("doc").agg(F.count(F.lit(1)).alias("n_distinct"))


def approx_vocabulary_size(token_rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``(doc, n_distinct)`` estimated with HyperLogLog++ sketches.

    Each task folds its tokens into one fixed-size sketch per document and the
    shuffle moves sketches, not ``(doc, word)`` pairs.  The set of documents is
    exact.  At ``rsd=0.02`` the estimate stays well within 10 % of the exact
    value; small counts are exact in the sketch's sparse mode.
    """
    agg = token_rows.groupBy("doc").agg(F.approx_count_distinct("word", rsd).alias("n_distinct"))
    return agg.select("doc", F.greatest(F.col("n_distinct"), F.lit(1)).cast("long").alias("n_distinct"))


def profile_word_counts(corpus: DataFrame) -> DataFrame:
    """``(word, n_index, n_stopword)``: totals of non-empty words under both tokenizer profiles, in one aggregate."""

    def found(profile: str) -> Column:
        counted = (F.lit(int(profile == p)).cast("long").alias(f"n_{p}") for p in ("index", "stopword"))
        return F.struct(nonempty_words(F.col("text"), profile).alias("words"), *counted)

    lines = corpus.select(F.explode(F.array(found("index"), found("stopword"))).alias("found"))
    rows = lines.select("found.n_index", "found.n_stopword", F.explode("found.words").alias("word"))
    return rows.groupBy("word").agg(*(F.sum(n).cast("long").alias(n) for n in ("n_index", "n_stopword")))


def profile_diff(corpus: DataFrame) -> DataFrame:
    """``(word, n_index, n_stopword)`` for the words whose totals differ between the profiles."""
    return profile_word_counts(corpus).where(F.col("n_index") != F.col("n_stopword"))


def document_token_counts(corpus: DataFrame, profile: str = "index") -> DataFrame:
    """Per document: ``n_lines``, ``n_tokens`` (empty words included) and ``n_empty``.

    Counted per line without exploding tokens, then summed per document with a
    map-side partial sum.  The corpus must hold one row per distinct line.
    """
    per_line = corpus.select(
        "doc",
        count_tokens(F.col("text"), profile).alias("t"),
        count_empty_tokens(F.col("text"), profile).alias("e"),
    )
    return per_line.groupBy("doc").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("t").cast("long").alias("n_tokens"),
        F.sum("e").cast("long").alias("n_empty"),
    )


def corpus_statistics(corpus: DataFrame) -> DataFrame:
    """One row of corpus-wide measures for both tokenizer profiles.

    Columns: ``n_documents, n_lines, n_null_lines, n_tokens_index,
    n_tokens_stopword, n_words_index, n_words_stopword, max_word_count``.
    Two aggregates each reduce to one row: lines (with token totals from
    per-line token counts, nothing exploded) and the distinct non-empty words
    with their totals in both profiles.  The rows are combined by a union and
    a final single-row aggregate, without any join.  The corpus must hold one
    row per distinct line.
    """
    lines = corpus.agg(
        F.count_distinct("doc").alias("n_documents"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("n_null_lines"),
        F.sum(count_tokens(F.col("text"), "index")).cast("long").alias("n_tokens_index"),
        F.sum(count_tokens(F.col("text"), "stopword")).cast("long").alias("n_tokens_stopword"),
    )

    vocabulary = profile_word_counts(corpus).agg(
        F.count_if(F.col("n_index") > 0).alias("n_words_index"),
        F.count_if(F.col("n_stopword") > 0).alias("n_words_stopword"),
        F.max("n_index").alias("max_word_count"),
    )

    def measures(df: DataFrame) -> DataFrame:
        named = F.array(*(F.struct(F.lit(name).alias("m"), F.col(name).cast("long").alias("v")) for name in df.columns))
        return df.select(F.inline(named))

    rows = measures(lines).unionByName(measures(vocabulary))
    order = [
        "n_documents",
        "n_lines",
        "n_null_lines",
        "n_tokens_index",
        "n_tokens_stopword",
        "n_words_index",
        "n_words_stopword",
        "max_word_count",
    ]
    return rows.agg(*[F.coalesce(F.max(F.when(F.col("m") == name, F.col("v"))), F.lit(0)).cast("long").alias(name) for name in order])


def approx_stop_words(corpus: DataFrame, min_count: int = 4000) -> DataFrame:
    """Stop words for callers that tolerate estimated counts.

    Partial sums make exact counting as cheap as a sample would be, and a
    sample of lines misjudges words that repeat within a line, so every line
    is counted and the error is zero.
    """
    return keep_frequent(word_counts(words(corpus, "stopword", keys=())), min_count)
