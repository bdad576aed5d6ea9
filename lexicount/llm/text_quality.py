"""Text quality as perplexity under a model of trusted text.

An interpolated, modified Kneser-Ney model of letters is learned from trusted
documents.  It reads words as they are written, with case and punctuation, so
markup, shouting and broken encoding surprise it as much as unusual spelling.
N-gram counts are summed in a shuffle; the model, which grows with the number
of distinct letter sequences rather than of texts, then visits each document.
A document is kept if its perplexity is no higher than that of nearly all
trusted documents in its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.hashed_words import WHITE_SPACE, slices
from lexicount.llm.id_filter import possible_rows
from lexicount.llm.letter_models import KneserNey, WordGrams
from lexicount.sources.locations import written_table


#: Trusted texts kept from the model that a language needs for a threshold of its own.
_ENOUGH = 50


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        grams, n = WordGrams(part.column("text"), WHITE_SPACE, fold=False).counts()
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])


def _perplexity(model: KneserNey):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = WordGrams(part.column("text"), WHITE_SPACE, fold=False)
            size = int(words.owner.max(initial=-1)) + 1
            chances = np.bincount(words.owner, model.log_chances(words.grams)[0], size)
            letters = np.bincount(words.owner, minlength=size)

            def per_text(values: np.ndarray, words: WordGrams = words) -> np.ndarray:
                return np.diff(np.concatenate((np.zeros(1), np.cumsum(values[words.word])))[words.bounds])

            mean = per_text(chances) / np.maximum(per_text(letters), 1)
            value = pa.array(np.exp(-mean), mask=words.sizes == 0)
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("lang"), value], ["id", "lang", "perplexity"])

    return run


def rate_quality(
    docs: DataFrame,
    trusted: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    quantile: float = 0.99,
) -> DataFrame:
    """Perplexity of each document, and whether it is within what trusted text of its language reaches.

    ``trusted`` holds the ids of trusted documents in its first column.
    Returns the id column, ``perplexity``, ``threshold`` and ``kept``.

    Texts without words (null, empty, blank) have a null perplexity and are
    not kept.  A language with too few trusted texts for a quantile, or null, takes
    the threshold over all languages; without any trusted text that is null and all texts
    with words are kept.  Repeated rows are rated alike.
    """
    base = docs.select(*(F.col(f"`{old}`").alias(new) for old, new in ((id_column, "id"), (text_column, "text"), (lang_column, "lang"))))
    known = trusted.select(F.col(trusted.columns[0]).alias("known")).distinct()
    # A fifth of the trusted documents is kept from the model, and shows what perplexity unseen good text has.
    unseen = F.pmod(F.xxhash64("known"), F.lit(5)) == 0
    taught = known.where(~unseen)
    texts = possible_rows(base, "id", taught).join(taught, F.col("id") == F.col("known"), "left_semi")
    counts = texts.select("text").mapInArrow(_counts, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    table = written_table(counts, "letter-counts").orderBy("gram").toPandas()
    model = KneserNey(table["gram"].to_numpy(np.int64), table["n"].to_numpy(np.int64)[None, :], modified=True)

    kind = docs.schema[id_column].dataType.simpleString()
    rated = written_table(base.mapInArrow(_perplexity(model), f"id {kind}, lang string, perplexity double"), "perplexities")
    own = rated.join(known.where(unseen), F.col("id") == F.col("known"), "left_semi")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10000)).alias("threshold")
    by_lang = own.groupBy(F.col("lang").alias("of_lang")).agg(limit, F.count("*").alias("texts"))
    by_lang = by_lang.where(F.col("texts") >= _ENOUGH).drop("texts")
    overall = F.lit(own.agg(limit).first()["threshold"]).cast("double")
    joined = rated.join(by_lang, F.col("lang") == F.col("of_lang"), "left")
    threshold = F.coalesce("threshold", overall)
    kept = F.col("perplexity").isNotNull() & (threshold.isNull() | (F.col("perplexity") <= threshold))
    return joined.select(F.col("id").alias(id_column), "perplexity", threshold.alias("threshold"), kept.alias("kept"))
