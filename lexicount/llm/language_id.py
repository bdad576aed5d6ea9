"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of letter trigrams, folded into a fixed
number of dimensions.  Document frequencies and centroids cover all training
texts; only the starting points of the clusters come from a bounded sample.
The most similar centroid by cosine names the language, and texts that are far
from every centroid can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.hashed_words import mixed, slices
from lexicount.llm.letter_models import WordGrams

DIMENSIONS = 2048
#: Distinct training texts, about, that give the clusters their starting points.
START_TEXTS = 2000
UNKNOWN = "und"
_ROWS = 1000


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each dimension's letter trigrams occur in each text."""
    words = WordGrams(texts)
    spot = (mixed((words.grams & 0xFFFFFF).astype(np.uint64)) % np.uint64(DIMENSIONS)).astype(np.int64)
    order = np.argsort(words.owner, kind="stable")
    spot, per_word = spot[order], np.bincount(words.owner, minlength=int(words.word.max(initial=-1)) + 1)
    counts, begins = per_word[words.word], (np.cumsum(per_word) - per_word)[words.word]
    ends = np.cumsum(counts)
    at = np.repeat(begins - ends + counts, counts) + np.arange(int(counts.sum()))
    row = np.repeat(np.repeat(np.arange(len(texts)), words.sizes), counts)
    return np.bincount(row * DIMENSIONS + spot[at], minlength=len(texts) * DIMENSIONS).reshape(-1, DIMENSIONS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1e-12)


def _vectors(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    counts = trigram_counts(texts)
    return _unit((np.log1p(counts) * rarity).astype(np.float32))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        for begin in range(0, part.num_rows, _ROWS):
            yield part.slice(begin, _ROWS)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, texts = np.zeros(DIMENSIONS, np.int64), 0
    for part in _parts(batches):
        sums += (trigram_counts(part.column("text")) > 0).sum(axis=0)
        texts += part.num_rows
    yield pa.RecordBatch.from_arrays([pa.array([*range(DIMENSIONS), -1]), pa.array([*sums.tolist(), texts])], ["spot", "n"])


def _clusters(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means from evenly spaced starting texts."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(10):
        near = np.argmax(vectors @ centres.T, axis=1)
        centres = _unit(np.array([vectors[near == k].sum(axis=0) if (near == k).any() else centres[k] for k in range(len(centres))]))
    return centres


class LanguageModel:
    """Centroids learned from texts with a known language."""

    def __init__(self, docs: DataFrame, text_column: str = "text", lang_column: str = "lang", clusters: int = 4):
        """Rows without a text or a language are ignored; without any rows every text is unknown."""
        texts = docs.select(F.col(f"`{text_column}`").alias("text"), F.col(f"`{lang_column}`").alias("lang"))
        texts = texts.where("text is not null and lang is not null")
        seen = texts.mapInArrow(_frequencies, "spot bigint, n bigint").groupBy("spot").agg(F.sum("n").alias("n")).toPandas()
        seen = dict(zip(seen["spot"], seen["n"], strict=True))
        total = int(seen.get(-1, 0))
        self.rarity = np.log((1 + total) / (1 + np.array([seen.get(i, 0) for i in range(DIMENSIONS)]))) + 0.1
        self.langs, self.centres = np.zeros(0, object), np.zeros((0, DIMENSIONS), np.float32)
        if not total:
            return
        share = int(1_000_000 * min(1.0, START_TEXTS / total))
        start = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < max(share, 1)) if share < 1_000_000 else texts
        # Copies of one text are one starting text, however many there are.
        start = start.distinct().toPandas().sort_values(["lang", "text"])
        langs, centres = [], []
        for lang, own in start.groupby("lang"):
            found = _clusters(_vectors(pa.array(own["text"], pa.string()), self.rarity), clusters)
            langs += [lang] * len(found)
            centres.append(found)
        if langs:
            self.langs, self.centres = np.array(langs, dtype=object), np.concatenate(centres)
        self._refine(texts)

    def _refine(self, texts: DataFrame) -> None:
        """Move each centroid to the mean of all training texts of its language that are nearest to it."""
        rarity, langs, centres = self.rarity, self.langs, self.centres

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[tuple[str, int], np.ndarray] = {}
            for part in _parts(batches):
                vectors, own = _vectors(part.column("text"), rarity), np.array(part.column("lang").to_pylist(), dtype=object)
                for lang in set(own.tolist()):
                    mine, places = vectors[own == lang], np.flatnonzero(langs == lang)
                    near = places[np.argmax(mine @ centres[places].T, axis=1)] if len(places) else np.full(len(mine), -1)
                    for k in set(near.tolist()):
                        total[lang, k] = total.get((lang, k), 0) + mine[near == k].sum(axis=0, dtype=np.float64)
            keys = list(total)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang for lang, _ in keys], pa.string()),
                    pa.array([k for _, k in keys], pa.int32()),
                    pa.array([total[key].tolist() for key in keys], pa.list_(pa.float64())),
                ],
                ["lang", "centre", "vector"],
            )

        parts = texts.mapInArrow(sums, "lang string, centre int, vector array<double>")
        spots = parts.select("lang", "centre", F.posexplode("vector").alias("spot", "value"))
        moved = spots.groupBy("lang", "centre", "spot").agg(F.sum("value").alias("value"))
        rows = moved.groupBy("lang", "centre").agg(F.sort_array(F.collect_list(F.struct("spot", "value")))["value"].alias("vector")).toPandas()
        rows = rows.sort_values(["lang", "centre"])
        self.langs = rows["lang"].to_numpy(dtype=object)
        self.centres = _unit(np.array(rows["vector"].tolist(), dtype=np.float32).reshape(-1, DIMENSIONS))

    def predict(self, docs: DataFrame, text_column: str = "text", least: float = 0.0) -> DataFrame:
        """The language and cosine similarity of each text, as ``lang_pred`` and ``score`` beside all other columns.

        A text that is null or has no letter, or is less similar than ``least``
        to every centroid, is ``und``; without a letter its score is 0.
        """
        rarity, langs, centres = self.rarity, self.langs, self.centres
        slim = docs.withColumn("__text", F.when(F.col(f"`{text_column}`").rlike(r"\p{L}"), F.col(f"`{text_column}`"))).drop(text_column)
        slim = slim.withColumnRenamed("__text", "text")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in _parts(batches):
                known = part.column("text").is_valid().to_numpy(zero_copy_only=False)
                best, score = np.full(part.num_rows, UNKNOWN, dtype=object), np.zeros(part.num_rows)
                if len(langs) and known.any():
                    near = _vectors(part.column("text"), rarity) @ centres.T
                    score = np.where(known, np.clip(near.max(axis=1), 0, 1), 0).astype(np.float64)
                    chosen = known & (score >= least)
                    best[chosen] = langs[np.argmax(near, axis=1)][chosen]
                others = [name for name in part.schema.names if name != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in others), pa.array(best, pa.string()), pa.array(score)],
                    [*others, "lang_pred", "score"],
                )

        kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in slim.schema.fields if f.name != "text")
        return slim.mapInArrow(run, f"{kinds}lang_pred string, score double")
