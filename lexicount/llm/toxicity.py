"""Toxicity scores from class-conditional Kneser-Ney models.

One model is learned from texts labelled toxic and one from ordinary texts,
over the letters of words, so that inflected and compounded forms of an
expression are recognised.  Rare expressions fall back to counts that both
models share and so speak for neither class.  A document's evidence is the sum
of its words' log-likelihood differences, as far as they exceed what ordinary
words reach by chance, over the root of its length.  A logistic curve, fitted
on labelled documents that the models have not seen, turns it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.hashed_words import slices
from lexicount.llm.id_filter import possible_rows
from lexicount.llm.letter_models import KneserNey, WordGrams
from lexicount.sources.locations import written_table

#: One labelled document in this many is kept from the models and fits the curve.
_CURVE_SHARE = 5
#: Log-likelihood difference that a word must exceed to count as evidence.
_CHANCE = 2.0
#: Documents of each class that fit the curve, about, if there are more.
CURVE_ROWS = 25_000


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        toxic = part.column("toxic").to_numpy(zero_copy_only=False)
        for label in (0, 1):
            grams, n = WordGrams(part.column("text").filter(pa.array(toxic == label))).counts()
            columns = [grams, *(n if label == c else np.zeros_like(n) for c in (0, 1))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "ordinary", "toxic"])


def _evidence(model: KneserNey):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = WordGrams(part.column("text"))
            chances = model.log_chances(words.grams)
            difference = np.bincount(words.owner, chances[1] - chances[0], int(words.owner.max(initial=-1)) + 1)
            excess = np.maximum(difference - _CHANCE, 0)[words.word]
            sums = np.diff(np.concatenate((np.zeros(1), np.cumsum(excess)))[words.bounds])
            evidence = np.maximum(sums, 0) / np.sqrt(np.maximum(words.sizes, 1))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(i) for i in range(part.num_columns)), pa.array(evidence)], [*part.schema.names, "__evidence"]
            )

    return run


def _curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over the evidence, both classes weighing the same."""
    if len(np.unique(toxic)) < 2:
        return 0.0, -30.0
    weight = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    inputs, beta = np.column_stack((evidence, np.ones(len(evidence)))), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ beta))
        slope = inputs.T @ (weight * (toxic - chance)) - 0.01 * beta * [1, 0]
        bend = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + np.diag([0.01, 1e-6])
        step = np.linalg.solve(bend, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


class ToxicityModel:
    """Models and score curve learned from labelled documents."""

    def __init__(self, docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"):
        """``labels`` holds ids and labels 0 or 1; null labels and unknown ids are ignored.

        Without examples of both classes every score is 0.  A class with too few
        examples to both teach the models and fit the curve is an error.
        """
        known = labels.select(F.col(f"`{id_column}`").alias("label_id"), F.col(f"`{label_column}`").cast("int").alias("toxic"))
        known = known.where("toxic in (0, 1) and label_id is not null")
        texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
        place = F.xxhash64("label_id", F.lit("curve"))
        own, fits = F.lit(False), F.lit(False)
        for toxic, rows, first in known.groupBy("toxic").agg(F.count(F.lit(1)), F.min(place)).collect():
            # At least one document of each class fits the curve.
            held = (F.col("toxic") == toxic) & ((F.pmod(place, F.lit(_CURVE_SHARE)) == 0) | (place == first))
            own |= held
            sample = F.pmod(F.xxhash64("label_id", F.lit("fit")), F.lit(max(rows, 1))) < CURVE_ROWS * _CURVE_SHARE
            fits |= held & (sample | (place == first))

        def labelled(part: DataFrame) -> DataFrame:
            return possible_rows(texts, "id", part).join(part, F.col("id") == F.col("label_id")).select("text", "toxic")

        counts = labelled(known.where(~own)).mapInArrow(_gram_counts, "gram bigint, ordinary bigint, toxic bigint")
        counts = written_table(counts.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")), "letter-counts")
        table = counts.orderBy("gram").toPandas()
        both = table[["ordinary", "toxic"]].to_numpy(dtype=np.int64).T
        self.models = KneserNey(table["gram"].to_numpy(dtype=np.int64), both)
        seen = self._with_evidence(labelled(known.where(fits)), "text").select("toxic", "__evidence").toPandas()
        taught, fitted = both.sum(axis=1) > 0, np.isin((0, 1), seen["toxic"])
        ready = bool((taught & fitted).all())
        if not ready and (taught | fitted).all():
            raise ValueError(f"too few labelled documents: classes {np.flatnonzero(taught)} teach the models, {np.flatnonzero(fitted)} fit the curve")
        self.curve = _curve(seen["__evidence"].to_numpy(dtype=float), seen["toxic"].to_numpy(dtype=float)) if ready else (0.0, -30.0)

    def _with_evidence(self, docs: DataFrame, text_column: str) -> DataFrame:
        named = docs.withColumnRenamed(text_column, "text") if text_column != "text" else docs
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in named.schema.fields)
        out = named.mapInArrow(_evidence(self.models), f"{kinds}, __evidence double")
        return out.withColumnRenamed("text", text_column) if text_column != "text" else out

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """``docs`` with ``__score`` between 0 and 1; a null, empty or wordless text has no evidence."""
        slope, offset = self.curve
        chance = 1 / (1 + F.exp(-(F.col("__evidence") * slope + offset)))
        return self._with_evidence(docs, text_column).withColumn("__score", chance).drop("__evidence")


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold`` under a model learned from all labels; columns are unchanged."""
    return ToxicityModel(docs, labels).score(docs).where(F.col("__score") < threshold).drop("__score")
