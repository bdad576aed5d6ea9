"""Hard negatives for contrastive training: near misses of other labels, just below each positive.

Scores are exact integers.  Vectors are scaled to whole numbers, and their
inner products are computed in a residue number system: one single-precision
matrix product for each of a few small primes, whose sums stay below 2**24 and
are therefore exact, put together again by the Chinese remainder theorem.

Anchors are compared with all vectors in cells of a grid: a chunk of vectors
meets a block of anchors, both of bounded size, and only the best few of each
cell go on.  Labels play no part in the distribution, so a frequent one is
spread like any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexicount.sources.locations import written_table

#: Vectors in a chunk and anchors in a block, on average.
CHUNK = 1 << 17
BLOCK = 1 << 13
#: Scores that are worked on at once.
_AT_ONCE = 1 << 21


def primes_for(length: int, largest: int) -> list[int]:
    """Primes that keep sums of ``length`` residue products exact and tell apart all scores up to ``largest``."""
    found, product = [], 1
    candidate = 2 * math.isqrt(((1 << 24) - 1) // max(length, 1)) + 1
    while product <= 2 * largest or not found:
        while candidate > 2 and any(candidate % k == 0 for k in range(2, math.isqrt(candidate) + 1)):
            candidate -= 1
        if candidate < 3 or product * candidate >= 1 << 62:
            raise ValueError("vectors are too long or too large for exact scores of 62 bits")
        found.append(candidate)
        product *= candidate
        candidate -= 1
    return found


class ResidueMatrix:
    """Rows of whole numbers as single-precision residues, centred on zero, for each prime."""

    def __init__(self, values: np.ndarray, primes: list[int]):
        self.primes = primes
        self.parts = [((values + p // 2) % p - p // 2).astype(np.float32) for p in primes]

    def scores(self, begin: int, end: int, others: ResidueMatrix) -> np.ndarray:
        """Exact inner products of the rows from ``begin`` to ``end`` with all rows of ``others``."""
        total, base = np.zeros((end - begin, len(others.parts[0])), dtype=np.int64), 1
        for prime, mine, theirs in zip(self.primes, self.parts, others.parts, strict=True):
            residue = (mine[begin:end] @ theirs.T).astype(np.int64)
            total += (residue - total) % prime * pow(base, -1, prime) % prime * base
            base *= prime
        total[total > base // 2] -= base
        return total


def _matrix(column: pa.ChunkedArray, length: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter lists are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), length), dtype=np.int64)
    out[np.arange(length) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _best(scores: np.ndarray, many: int) -> np.ndarray:
    """Places of the highest scores, highest first, ties in order of their places."""
    places = np.arange(len(scores))
    if len(scores) > 4 * many:
        places = np.flatnonzero(scores >= np.partition(scores, -many)[-many])
    return places[np.argsort(-scores[places], kind="stable")][:many]


def _window(scores: np.ndarray, top: int, percent: int, many: int) -> np.ndarray:
    """Places of the best scores between ``percent`` of ``top`` and ``top``."""
    inside = np.flatnonzero((scores <= top) & (100 * scores >= percent * top))
    return inside[_best(scores[inside], many)]


def _on_grid(vectors: DataFrame, anchors: DataFrame, counts: tuple[int, int], work: Callable, schema: str) -> DataFrame:
    """Call ``work`` with each chunk of vectors and each block of anchors."""
    chunks, blocks = counts
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int")).withColumn("block", every(blocks))
    asked = anchors.toDF(*anchors.columns).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("chunk", every(chunks))
    return rows.groupBy("chunk", "block").cogroup(asked.groupBy("chunk", "block")).applyInArrow(work, schema)


def _scored(rows: pa.Table, anchors: pa.Table, length: int, primes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's place with its scores against all rows."""
    if not rows.num_rows or not anchors.num_rows:
        return
    theirs, mine = (ResidueMatrix(_matrix(t.column("vector"), length), primes) for t in (rows, anchors))
    step = max(_AT_ONCE // rows.num_rows, 1)
    for begin in range(0, anchors.num_rows, step):
        yield from enumerate(mine.scores(begin, min(begin + step, anchors.num_rows), theirs), begin)


def _arrays(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(n).to_numpy() for n in names]


def _table(kinds: pa.Table, **columns: list) -> pa.Table:
    """A table of result columns; those that hold ids take the type of the id column."""
    kind = kinds.schema.field("id").type
    return pa.table({n: pa.array(v, pa.int64() if n.endswith("score") else kind) for n, v in columns.items()})


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring vectors of other labels in a window below it.

    ``is_anchor`` is a condition over ``vectors``.  Components become whole
    numbers, ``floor(scale * x)``; the score of two vectors is their inner
    product.  An anchor's positives are the ``positives`` best other vectors of
    its label.  Negatives score at least ``percent`` % of the positive's score
    and no more than all of it.  Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows take no part if their id, label, vector or any
    component is null, or a component is not finite.  Of rows that share an id
    one takes part, that of the smallest label and then of the smallest
    components.  A shorter vector counts as filled up with zeros.  Anchors
    without positives, and positives without negatives, have no rows.
    """
    spark = vectors.sparkSession
    component = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(F.col("vector").cast("array<double>"), lambda x: F.floor(x * scale))
    taking_part = vectors.select(
        F.col(f"`{id_column}`").alias("id"),
        F.col(f"`{label_column}`").alias("label"),
        F.col(f"`{vector_column}`").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", component))
    rows = taking_part.select("id", F.struct("label", whole.alias("vector"), "anchor").alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    rows = written_table(rows.select("id", "row.*"), "whole-vectors")

    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, anchored, length, largest = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector")), F.max(square)).first()
    length = length or 0
    primes = primes_for(length, math.ceil((largest or 0) * (1 + 1e-9)))
    counts = max(spark.sparkContext.defaultParallelism, -(-count // CHUNK)), max(-(-anchored // BLOCK), 1)
    kind = rows.schema["id"].dataType.simpleString()
    everything, anchors = rows.drop("anchor"), rows.where("anchor").drop("anchor")

    def same_label(table: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": []}
        table = table.sort_by("id")
        row_labels, (names, labels) = table.column("label").to_numpy(), _arrays(asked, "id", "label")
        for label in np.unique(labels):
            own = table.filter(pa.array(row_labels == label))
            ids, mine = own.column("id").to_numpy(), np.flatnonzero(labels == label)
            for at, scores in _scored(own, asked.take(pa.array(mine)), length, primes):
                name = names[mine[at]]
                others = np.flatnonzero(ids != name)
                best = others[_best(scores[others], positives)]
                out["anchor_id"] += [name] * len(best)
                out["positive_id"] += ids[best].tolist()
                out["positive_score"] += scores[best].tolist()
        return _table(asked, **out)

    def first(found: DataFrame, group: list[str], score: str, name: str, many: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(score), name)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= many)

    chosen = _on_grid(everything, anchors, counts, same_label, f"anchor_id {kind}, positive_id {kind}, positive_score bigint")
    chosen = written_table(first(chosen, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    wanted = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def other_labels(table: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "negative_id": [], "positive_score": [], "negative_score": []}
        table = table.sort_by("id")
        (ids, row_labels), (names, labels) = _arrays(table, "id", "label"), _arrays(asked, "id", "label")
        given = asked.column("positives").to_pylist()
        for at, scores in _scored(table, asked, length, primes):
            others = np.flatnonzero(row_labels != labels[at])
            for positive in given[at]:
                best = others[_window(scores[others], positive["positive_score"], percent, negatives)]
                out["anchor_id"] += [names[at]] * len(best)
                out["positive_id"] += [positive["positive_id"]] * len(best)
                out["positive_score"] += [positive["positive_score"]] * len(best)
                out["negative_id"] += ids[best].tolist()
                out["negative_score"] += scores[best].tolist()
        return _table(asked, **out)

    schema = f"anchor_id {kind}, positive_id {kind}, negative_id {kind}, positive_score bigint, negative_score bigint"
    found = _on_grid(everything, anchors.join(wanted, "id"), counts, other_labels, schema)
    found = first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
