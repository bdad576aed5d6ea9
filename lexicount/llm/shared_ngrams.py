"""Which n-gram sets can be similar to another one at all.

A set that reaches a similarity of t with another one shares at least t of its
members with it.  So a set with more than 1 - t members that no other set has
is similar to none, and in most corpora that holds for most documents.

Lone members are counted in a fixed part of the universe of n-grams, chosen by
their hashes: more than 1 - t of a set's members found there is as much proof as
in all of it.  Each block of texts sends its n-grams to the buckets of the
universe, which answer with the places of the lone ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexicount.llm.hashed_words import HashedWords, slices

#: N-grams that a bucket holds on average.
_BUCKET = 2_000_000
_ROWS = "bucket int, block bigint, grams binary, places binary, sets binary, sizes binary"
_COLUMNS = ["bucket", "block", "grams", "places", "sets", "sizes"]


def _to_buckets(sets_of: Callable[[pa.Array], HashedWords], names_of: Callable[[HashedWords], np.ndarray], buckets: int, used: int):
    """Per block of texts: the n-grams of each used bucket with the place of their text, and one row that names the sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = sets_of(part.column("text"))
            sizes, names = np.diff(sets.bounds), names_of(sets)
            block = int(names.sum())
            bucket = ((sets.hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            wanted = np.flatnonzero(bucket < used)
            order = wanted[np.argsort(bucket[wanted], kind="stable")]
            grams = sets.hashes[order].astype(np.uint32)
            places = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)[order]
            edges = np.searchsorted(bucket[order], np.arange(used + 1))
            rows = [
                (k, block, grams[begin:end].tobytes(), places[begin:end].tobytes(), None, None)
                for k, (begin, end) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))
                if begin < end
            ]
            rows.append((block % used, block, b"", b"", names.tobytes(), sizes.astype(np.int64).tobytes()))
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], _COLUMNS)

    return run


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[list[dict]]:
    """The rows with equal values of ``column``, which come together."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0][column] != row[column]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _lone_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block and bucket: the places of the texts whose n-grams occur once in the bucket."""
    for rows in _runs(batches, "bucket"):
        grams = np.frombuffer(b"".join(r["grams"] for r in rows), np.uint32)
        order = np.argsort(grams)
        new = np.concatenate((np.ones(1, bool), grams[order[1:]] != grams[order[:-1]], np.ones(1, bool)))
        lone = np.zeros(len(grams), dtype=bool)
        lone[order] = (new[:-1] & new[1:])[: len(grams)]
        at = 0
        for row in rows:
            places = np.frombuffer(row["places"], np.uint16)
            found = places[lone[at : at + len(places)]].tobytes()
            at += len(places)
            yield pa.RecordBatch.from_pylist(
                [{"block": row["block"], "places": found, "sets": row["sets"], "sizes": row["sizes"]}],
                pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("places", "sets", "sizes"))]),
            )


def _not_alone(percent: int):
    """The sets of each block with few enough lone n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, "block"):
            places = np.frombuffer(b"".join(r["places"] for r in rows), np.uint16)
            for row in rows:
                if row["sets"] is not None:
                    names, sizes = (np.frombuffer(row[c], np.int64) for c in ("sets", "sizes"))
                    able = (sizes > 0) & (100 * np.bincount(places, minlength=len(sizes))[: len(sizes)] <= (100 - percent) * sizes)
                    yield pa.RecordBatch.from_arrays([pa.array(names[able])], ["set"])

    return run


def sets_with_shared_members(
    docs: DataFrame,
    sets_of: Callable[[pa.Array], HashedWords],
    names_of: Callable[[HashedWords], np.ndarray],
    members: int,
    percent: int,
) -> DataFrame:
    """Names (``set``) of all sets that may reach a similarity of ``percent`` / 100 with another one, and of few others.

    ``docs`` has a column ``text`` and about ``members`` n-grams in all.  A
    text that occurs twice counts as two sets and is never left out.
    """
    # Unrelated texts then have 2.5 times as many lone members as a similar pair may have, if all of theirs are lone.
    share = min(1.0, 2.5 * (100 - percent) / 100)
    used = max(8, int(members * share / _BUCKET) + 1)
    sent = docs.select("text").mapInArrow(_to_buckets(sets_of, names_of, int(used / share), used), _ROWS)
    lone = (
        sent.repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_lone_places, "block bigint, places binary, sets binary, sizes binary")
    )
    return lone.repartition("block").sortWithinPartitions("block").mapInArrow(_not_alone(percent), "set bigint").distinct()
