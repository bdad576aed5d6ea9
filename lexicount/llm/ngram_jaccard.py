"""Similarity self-join of documents on the Jaccard similarity of their word n-grams.

The join is exact and never compares all documents.  It works by a pigeonhole
over a partition of the universe of n-grams:

1. Two sets of similar sizes can only reach the threshold if they differ in at
   most H members.  For each band of sizes the universe is cut into segments,
   each of which tolerates no difference (its subset is indexed whole) or one
   difference (its subset and all subsets with one member deleted are indexed).
   If the tolerances add up to more than H, two similar sets share an index
   key.  ``size_bands`` chooses the mix with the lowest expected cost.
2. Sets that share a key are compared by parity maps, whose distance never
   exceeds the number of differing members, so no similar pair is lost.  Of a
   group of candidates only a spanning forest of the closest pairs is checked
   at first; where a tree of it turns out to be torn, a second pass checks the
   pairs still apart.  Thousands of near copies thus cost a few checks each.
3. Each pair found is checked on its whole n-gram sets.

A few segments are searched first.  They link nearly all members of a large
group of near copies; of the other segments' keys, those that only bring
together sets of one such group are dropped at once.  The segments are searched
in shares, so the keys of one share at a time are on disk.

Sets with too many n-grams of their own to be similar to any other are left out
from the start.  Equal sets are one class throughout, indexed once and never
expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexicount.llm.components import components
from lexicount.llm.hashed_words import WHITE_SPACE, HashedWords, hashed_words, mixed, sequences, slices
from lexicount.llm.id_filter import possible_rows, rows_without
from lexicount.llm.shared_ngrams import sets_with_shared_members
from lexicount.sources.locations import written_table

#: Bits of the widest parity map; smaller sets have narrower ones, of their size or more.
_MAP_BITS = 4096
_LEAST_BITS = 256
#: Candidate groups above this size are compared in tiles of at most twice as many sets.
TILE = 2048
#: Assumed share of all documents that hold one and the same stock passage; only steers the cost model.
_STOCK = 0.001
#: Assumed n-grams of such a passage.
_STOCK_GRAMS = 50
#: Maps that are compared with a whole group at once.
_ROWS = 64
#: In groups of up to this many sets all pairs are checked.
_FEW = 4
#: One in this many of the segments that tolerate no difference is searched first.
_FIRST = 4
#: Shares in which the other segments are searched.
_SHARES = 3
_LARGEST = 1 << 34
_PAIR = ["a", "b", "tree"]


@dataclass(frozen=True)
class Band:
    """How sets of ``low`` to ``high`` members are indexed."""

    low: int
    high: int
    segments: int
    doubled: int  # the first segments, which tolerate one difference
    slack: int  # tolerance beyond H + 1, to make up for segments with hardly any members


def _losses(mean: float) -> tuple[float, float]:
    """Expected tolerance lost per segment with too few members for a telling key, whole and doubled."""
    bare = math.exp(-mean)
    return bare * (1 + mean), bare * (2 + 2 * mean + mean * mean / 2)


def _allocation(low: int, high: int, differ: int, documents: int) -> tuple[int, int, int]:
    """Segments, doubled segments and slack with the least expected keys and false candidates."""
    best = (math.inf, 1, 0, 0)
    size = math.sqrt(low * high)
    for doubled in sorted({(differ + 1) * k // 16 for k in range(9)} | {min(differ, 1)}):
        for spread in (0, 1, 2, 4):
            slack = 0
            for _ in range(12):
                segments = differ + 1 + slack - doubled
                whole, twice = _losses(size / segments)
                lost = (segments - doubled) * whole + doubled * twice
                slack = min(math.ceil(lost + spread * math.sqrt(lost)) if spread else 0, 2 * differ + 2)
            segments = differ + 1 + slack - doubled
            mean = size / segments
            whole, twice = _losses(mean)
            lost = (segments - doubled) * whole + doubled * twice
            short = math.erfc((slack + 0.5 - lost) / math.sqrt(2 * lost + 1e-9)) / 2
            stock = (_STOCK_GRAMS / segments) ** 2 / 2 * math.exp(-mean) * (segments + doubled * mean)
            cost = segments + doubled * mean + (_STOCK * stock + short * short) * documents
            best = min(best, (cost, segments, doubled, slack))
    return best[1:]


def size_bands(percent: int, documents: int) -> list[Band]:
    """Bands for all set sizes; a pair belongs to the band of its larger set."""
    bands, low = [], 1
    while low < _LARGEST:
        high = max(low, low * 100 // percent)
        differ = (100 - percent) * 2 * high // (100 + percent)
        if differ:
            bands.append(Band(-(-percent * low // 100), high, *_allocation(low, high, differ, documents)))
        low = high + 1
    return bands


def ngram_sets(texts: pa.Array, words: int) -> HashedWords:
    """The distinct word n-grams of each text in ascending order of their hashes."""
    grams = sequences(hashed_words(texts, WHITE_SPACE), words)
    for i in range(len(texts)):
        grams.of(i).sort()
    new = np.ones(len(grams.hashes), dtype=bool)
    new[1:] = grams.hashes[1:] != grams.hashes[:-1]
    new[grams.bounds[:-1][np.diff(grams.bounds) > 0]] = True
    return HashedWords(grams.hashes[new], np.concatenate((np.zeros(1, np.int64), np.cumsum(new)))[grams.bounds])


def _sums(values: np.ndarray, sets: HashedWords) -> np.ndarray:
    return np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))[sets.bounds])


def _names(sets: HashedWords) -> np.ndarray:
    """A 64-bit name of each whole set."""
    return mixed(_sums(mixed(sets.hashes), sets)).view(np.int64)


def _folded(maps: list[bytes], width: int) -> np.ndarray:
    """Parity maps as rows of ``width`` 64-bit words; wider ones are folded, which never raises a distance."""
    sizes = np.fromiter(map(len, maps), np.int64, len(maps))
    out = np.empty((len(maps), width), dtype=np.uint64)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        bits = np.frombuffer(b"".join([maps[i] for i in rows.tolist()]), np.uint64)
        out[rows] = np.bitwise_xor.reduce(bits.reshape(len(rows), -1, width), axis=1)
    return out


def _describe(words: int):
    """Per document: id, set size, a 128-bit name of the set, and its parity map."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = ngram_sets(part.column("text"), words)
            sizes = np.diff(sets.bounds)
            second = _sums(mixed(~sets.hashes), sets).view(np.int64)
            spot = (mixed(sets.hashes + np.uint64(1)) % np.uint64(_MAP_BITS)).astype(np.int64)
            spot += np.repeat(np.arange(len(sizes)) * _MAP_BITS, sizes)
            bits = np.packbits((np.bincount(spot, minlength=len(sizes) * _MAP_BITS) & 1).astype(np.uint8)).reshape(len(sizes), -1)
            widths = 1 << np.ceil(np.log2(np.clip(sizes, _LEAST_BITS, _MAP_BITS))).astype(np.int64)
            maps = [np.bitwise_xor.reduce(b.reshape(-1, w // 8)).tobytes() for b, w in zip(bits, widths.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes), pa.array(_names(sets)), pa.array(second), pa.array(maps, pa.binary())],
                ["id", "n", "set", "set2", "bits"],
            )

    return run


def segment_shares(band: Band) -> np.ndarray:
    """The share in which each segment of a band is searched; share 0 comes first and has one key per segment."""
    place = np.arange(band.segments)
    first = (place >= band.doubled) & ((place - band.doubled) % _FIRST == 0)
    return np.where(first, 0, 1 + place % _SHARES)


def band_keys(sets: HashedWords, chosen: np.ndarray, band: Band, share: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of the chosen sets in one share of a band's segments, and the set that each key comes from."""
    searched = segment_shares(band) == share
    sizes = np.diff(sets.bounds)[chosen]
    members = sets.hashes[np.repeat(sets.bounds[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    count = np.uint64(band.segments)
    segment = (((members >> np.uint64(32)) * count) >> np.uint64(32)).astype(np.int64)
    slot = np.repeat(np.arange(len(chosen)) * band.segments, sizes) + segment
    begins = np.flatnonzero(np.concatenate((np.ones(1, bool), slot[1:] != slot[:-1])))
    lengths = np.diff(np.append(begins, len(slot)))
    values = mixed(members)
    sums = np.add.reduceat(values, begins)
    tags = mixed(np.arange(band.segments, dtype=np.uint64) + np.uint64(band.high << 20))
    telling = (lengths > 1) & searched[segment[begins]]
    keys, owners = [mixed(sums + tags[segment[begins]])[telling]], [(slot[begins] // band.segments)[telling]]

    # One member deleted, in segments that tolerate a difference.
    fuller = np.repeat((segment[begins] < band.doubled) & (lengths > 2) & searched[segment[begins]], lengths)
    keys.append(mixed(np.repeat(sums, lengths)[fuller] - values[fuller] + tags[segment[fuller]]))
    owners.append(slot[fuller] // band.segments)

    # A key of one member or none would bring together everything that holds a common phrase.
    # Up to the slack such keys are not needed; sets that lack more share one key per poor segment.
    filled = np.zeros(len(chosen) * band.segments, dtype=np.int64)
    filled[slot[begins]] = lengths
    filled = filled.reshape(len(chosen), band.segments)
    doubled = np.arange(band.segments) < band.doubled
    lost = (filled <= 1) * (1 + doubled) + (filled == 2) * doubled
    row, column = np.nonzero((lost > 0) & (lost.sum(axis=1) > band.slack)[:, None] & searched)
    keys.append(mixed(tags[column] + np.uint64(1)))
    owners.append(row)
    return np.concatenate(keys), np.concatenate(owners)


def _index(words: int, bands: list[Band], share: int):
    """Index keys of each document's set in one share of the segments; a set that a task meets again is not indexed again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches, "text"):
            sets = ngram_sets(part.column("text"), words)
            sizes, names = np.diff(sets.bounds), _names(sets)
            fresh = np.zeros(len(names), dtype=bool)
            if len(seen) > 1_000_000:
                seen.clear()
            for i, name in enumerate(names.tolist()):
                fresh[i] = name not in seen
                seen.add(name)
            for band in bands:
                chosen = np.flatnonzero(fresh & (sizes >= band.low) & (sizes <= band.high))
                if len(chosen):
                    keys, owners = band_keys(sets, chosen, band, share)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), pa.array(names[chosen[owners]])], ["key", "set"]
                    )

    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of the sets that share a key, if they are few; larger groups stay rows with their key.

    Rows come with equal keys together.  The rows of a small group may lie in
    two batches, so each batch is held back from the start of its last group.
    """
    held, pairs = None, set()
    names = ["a", "b", "key", "together"]

    def cut(key: np.ndarray, name: np.ndarray, together: np.ndarray) -> Iterator[pa.RecordBatch]:
        few = together <= _FEW
        for step in range(1, _FEW):
            same = few[:-step] & (key[step:] == key[:-step]) & (name[step:] != name[:-step])
            one, other = name[:-step][same], name[step:][same]
            pairs.update(zip(np.minimum(one, other).tolist(), np.maximum(one, other).tolist(), strict=True))
        many = ~few
        if many.any():
            yield pa.RecordBatch.from_arrays([pa.array(x[many]) for x in (name, name, key, together)], names)

    for batch in batches:
        arrays = [batch.column(c).to_numpy() for c in ("key", "set", "together")]
        arrays = [np.concatenate(x) for x in zip(held, arrays, strict=True)] if held else arrays
        if len(arrays[0]):
            last = max(int(np.searchsorted(np.flatnonzero(arrays[0] != arrays[0][-1]), len(arrays[0]))), 0)
            last = last if arrays[2][-1] <= _FEW else len(arrays[0])
            yield from cut(*(x[:last] for x in arrays))
            held = [x[last:] for x in arrays]
        if len(pairs) > 200_000:
            yield _pair_batch(pairs, names)
    if held:
        yield from cut(*held)
    yield _pair_batch(pairs, names)


def _pair_batch(pairs: set[tuple[int, int]], names: list[str]) -> pa.RecordBatch:
    both = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2)
    pairs.clear()
    empty = pa.nulls(len(both), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1]), empty, empty][: len(names)], names)


def _groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[list[np.ndarray]]:
    """Maps and other columns of the rows with equal (key, tile) in sorted batches; a run may span batches."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table, last: bool) -> Iterator[list[np.ndarray]]:
        key, tile = (table.column(c).to_numpy() for c in ("key", "tile"))
        edges = np.flatnonzero((key[1:] != key[:-1]) | (tile[1:] != tile[:-1])) + 1
        edges = np.concatenate((np.zeros(1, np.int64), edges, np.full(int(last), len(key), np.int64)))
        arrays = [table.column(c).to_numpy() for c in columns]
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            if end - begin > 1:
                maps = table.column("bits").slice(begin, end - begin).to_pylist()
                yield [_folded(maps, min(map(len, maps)) // 8), *(a[begin:end] for a in arrays)]
        held[:] = [] if last else table.slice(int(edges[-1])).combine_chunks().to_batches()

    for batch in batches:
        if batch.num_rows:
            ends = (batch.column("key")[-1], batch.column("tile")[-1])
            same = held and (held[0].column("key")[0], held[0].column("tile")[0]) == ends
            held.append(batch)
            if not same:
                yield from cut(pa.Table.from_batches(held), last=False)
    if held:
        yield from cut(pa.Table.from_batches(held), last=True)


def _narrow(sizes, bits, limit) -> np.ndarray:
    """The maps, folded to the least width at which unrelated sets of these sizes still lie too far apart."""
    total, most = 2 * int(sizes.max()), bits.shape[1]
    width = next((w for w in (4, 8, 16, 32) if w < most and 32 * w * -math.expm1(-total / (32 * w)) > 1.5 * limit(total)), most)
    return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, width), axis=1)


def _near_rows(sizes, bits, limit):
    """A function that gives the wanted rows whose maps allow the threshold with row ``i``, and their excess over it.

    Most rows are ruled out by narrower maps.  Folding a parity map never
    raises a distance, so no row is lost.
    """
    narrow = np.ascontiguousarray(_narrow(sizes, bits, limit).T)

    def near(i: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        most = limit(sizes + sizes[i])
        least = np.bitwise_count(narrow ^ narrow[:, i : i + 1]).sum(axis=0, dtype=np.uint16)
        rows = np.flatnonzero(wanted & (least <= most))
        excess = np.bitwise_count(bits[rows] ^ bits[i]).sum(axis=1, dtype=np.int64) - most[rows]
        return rows[excess <= 0], excess[excess <= 0]

    return near


def _with_partner(sizes, bits, trees, limit) -> np.ndarray:
    """Places of the rows whose maps allow the threshold with a row of another tree, by blocks; ``sizes`` ascend."""
    paired = np.zeros(len(sizes), dtype=bool)
    words = np.ascontiguousarray(_narrow(sizes, bits, limit).T)
    for begin in range(0, len(sizes), _ROWS):
        end = min(begin + _ROWS, len(sizes))
        apart = np.zeros((end - begin, len(sizes) - begin), dtype=np.uint16)
        for word in words:
            apart += np.bitwise_count(word[begin:end, None] ^ word[begin:])
        near = apart <= np.minimum(limit(sizes[begin:] + sizes[end - 1]), np.iinfo(np.uint16).max).astype(np.uint16)
        near &= trees[begin:end, None] != trees[begin:]
        paired[begin:end] |= near.any(axis=1)
        paired[begin:] |= near.any(axis=0)
    return np.flatnonzero(paired)


def _closest_pairs(bits, names, sizes, trees, limit) -> Iterator[tuple[int, int]]:
    """A spanning forest of the pairs whose maps allow the threshold, closest first, among rows that link different trees."""
    order = np.argsort(sizes, kind="stable")
    order = order[_with_partner(sizes[order], bits[order], trees[order], limit)]
    if not len(order):
        return
    bits, names, sizes = bits[order], names[order], sizes[order]
    near = _near_rows(sizes, bits, limit)
    left = np.ones(len(names), dtype=bool)
    gap, parent, at = np.full(len(names), 1 << 40), np.zeros(len(names), np.int64), 0
    for _ in range(len(names) - 1):
        left[at] = False
        rows, excess = near(at, left)
        nearer = excess < gap[rows]
        gap[rows[nearer]], parent[rows[nearer]] = excess[nearer], at
        at = int(np.argmin(np.where(left, gap, 1 << 41)))
        if gap[at] <= 0:
            yield names[parent[at]], names[at]


class _Trees:
    """Sets that a task has linked so far; a tree is named by its smallest member."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def top(self, name: int) -> int:
        above = self.above
        while (up := above.get(name, name)) != name:
            above[name] = above.get(up, up)
            name = up
        return name

    def link(self, a: int, b: int) -> None:
        a, b = sorted((self.top(a), self.top(b)))
        self.above[a] = self.above[b] = a


def _pairs_apart(bits, names, sizes, parts, limit) -> Iterator[tuple[int, int]]:
    """All pairs of different parts whose maps allow the threshold."""
    if (parts == parts[0]).all():
        return
    near, later = _near_rows(sizes, bits, limit), np.ones(len(names), dtype=bool)
    for i in range(len(names) - 1):
        later[i] = False
        for j in near(i, later & (parts != parts[i]))[0]:
            yield names[i], names[j]


def _candidates(percent: int, apart: bool):
    """Pairs to check; without ``apart``, also all sets linked by them (with no partner) and the tree each is in.

    Near copies meet under many keys.  Sets that a task has linked already, or
    that are in one ``part`` from the start, are not compared again; whatever
    that leaves out lies within one tree or part.
    """

    def limit(sizes: np.ndarray) -> np.ndarray:
        return (100 - percent) * sizes // (100 + percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: set[tuple[int, int]] = set()
        trees, heads, linked = _Trees(), set(), set()
        for bits, names, sizes, parts in _groups(batches, ["set", "n", "part"]):
            if apart:
                found = _pairs_apart(bits, names, sizes, parts, limit)
            else:
                for i in np.flatnonzero(parts != names).tolist():
                    if int(names[i]) not in trees.above:
                        trees.link(int(names[i]), int(parts[i]))
                        heads.add(int(parts[i]))
                tops = np.fromiter(map(trees.top, names.tolist()), np.int64, len(names))
                found = _closest_pairs(bits, names, sizes, tops, limit) if (tops != tops[0]).any() else ()
            for a, b in found:
                if not apart:
                    if trees.top(int(a)) == trees.top(int(b)):
                        continue
                    trees.link(int(a), int(b))
                    linked.add(int(a))
                pairs.add((int(min(a, b)), int(max(a, b))))
                if len(pairs) >= 100_000:
                    yield _pair_batch(pairs, _PAIR)
        yield _pair_batch(pairs, _PAIR)
        grown = set(map(trees.top, linked))
        members = [(name, top) for name in list(trees.above) if name not in heads and (top := trees.top(name)) in grown]
        names, tops = (pa.array([m[k] for m in members], pa.int64()) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([names, pa.nulls(len(names), pa.int64()), tops], _PAIR)

    return run


def _sets_met(docs: DataFrame, words: int, bands: list[Band], share: int) -> DataFrame:
    """Sets that share a key of some segments: few as pairs ``a, b``, larger groups as rows ``a, key, together``."""
    same_key = Window.partitionBy("key")
    return (
        docs.mapInArrow(_index(words, bands, share), "key bigint, set bigint")
        .repartition("key")
        .select("key", "set", *(f("set").over(same_key).alias(n) for f, n in ((F.min, "lo"), (F.max, "hi"), (F.count, "together"))))
        .where("lo < hi")
        .select("key", "set", "together")
        .mapInArrow(_meetings, "a bigint, b bigint, key bigint, together bigint")
    )


def _across_parts(met: DataFrame) -> DataFrame:
    """The sets that met, without groups that lie in one part."""
    group = Window.partitionBy(F.coalesce("key", F.xxhash64("a", "b")))
    ends = (f("part").over(group).alias(n) for f, n in ((F.min, "lo"), (F.max, "hi")))
    return met.select("*", *ends).where("key is null or lo < hi").drop("lo", "hi")


def _near_enough(classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose maps allow the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = [batch.column(c).to_pylist() for c in ("bits_a", "bits_b")]
            widths = np.array([min(map(len, both)) // 8 for both in zip(*maps, strict=True)])
            sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            near = np.zeros(batch.num_rows, dtype=bool)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                one, other = (_folded([side[i] for i in rows.tolist()], width) for side in maps)
                apart = np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64)
                near[rows] = apart <= (100 - percent) * sizes[rows] // (100 + percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    maps = classes.select("set", "n", "bits")
    both = pairs.join(maps.toDF("a", "n_a", "bits_a"), "a").join(maps.toDF("b", "n_b", "bits_b"), "b")
    return both.mapInArrow(run, "a bigint, b bigint")


def _tiled(members: DataFrame, tile: int) -> DataFrame:
    """Rows of groups above ``tile`` go to all tiles of their chunk, so that every pair meets in one task."""
    chunks = F.ceil(F.col("together") / tile)
    own = F.pmod(F.xxhash64("set"), chunks)
    return (
        members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), chunks - 1)))
        .withColumn("tile", F.least(own, "other") * chunks + F.greatest(own, "other"))
        .drop("other", "together")
        .repartition("key", "tile")
        .sortWithinPartitions("key", "tile")
    )


def _confirmed(docs: DataFrame, classes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of sets that reach the threshold on their whole n-gram sets, as pairs of class ids."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = ngram_sets(part.column("text"), words)
            grams = pa.ListArray.from_arrays(pa.array(sets.bounds, pa.int32()), pa.array(sets.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("id"), grams], ["id", "grams"])

    ids = classes.select("set", "id")
    named = pairs.join(ids.toDF("a", "id_a"), "a").join(ids.toDF("b", "id_b"), "b").select("id_a", "id_b")
    named = written_table(named, "pairs")
    wanted = named.select("id_a").union(named.select("id_b")).distinct()
    kind = docs.schema["id"].dataType.simpleString()
    sets = possible_rows(docs, "id", wanted).mapInArrow(members, f"id {kind}, grams array<bigint>")
    joined = named.join(sets.toDF("id_a", "grams_a"), "id_a").join(sets.toDF("id_b", "grams_b"), "id_b")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - shared
    return joined.where(shared * 100 >= union * percent).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def similar_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
    tile: int = TILE,
) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    Words are runs of characters other than ASCII white space, with ``A``-``Z``
    read as ``a``-``z``; a text of fewer than ``words`` words is one n-gram.
    Returns one row per row of ``docs``: the id column, ``n_shingles`` (the
    set's size) and ``component_id``, the smallest id reachable by links.

    Null, empty and blank texts have no n-grams, link with nothing and are
    their own component.  Rows that share an id are one document.  Rows
    without an id take part through their texts, but name no component: if no
    document of a component has an id, its ``component_id`` is null.  Other
    columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    described = written_table(
        docs.mapInArrow(_describe(words), f"id {kind}, n bigint, set bigint, set2 bigint, bits binary"), "ngram-sets"
    )
    classes = written_table(
        described.where("n > 0").groupBy("set", "set2").agg(F.min("id").alias("id"), F.max("n").alias("n"), F.max("bits").alias("bits")),
        "set-classes",
    )
    members = classes.agg(F.sum("n")).first()[0] or 0
    able = sets_with_shared_members(
        possible_rows(docs, "id", classes.select("id")), partial(ngram_sets, words=words), _names, members, percent
    )
    every, classes = classes, written_table(classes.join(able, "set", "left_semi"), "set-classes")
    bands = size_bands(percent, classes.count())
    indexed = possible_rows(docs, "id", classes.select("id"))
    maps = classes.select(F.col("set").alias("set_"), "n", "bits")

    def parts_by(found: DataFrame) -> DataFrame:
        """The sets linked so far, with a number for the component of each."""
        linked = classes.join(found, classes["id"] == found["node"])
        return linked.select(F.col("set").alias("set_"), F.xxhash64("component").alias("part")).distinct()

    def with_parts(rows: DataFrame, parts: DataFrame, column: str) -> DataFrame:
        return rows.join(parts, F.col(column) == F.col("set_"), "left").withColumn("part", F.coalesce("part", column)).drop("set_")

    def compared(members: DataFrame, apart: bool) -> DataFrame:
        tiles = _tiled(members.join(maps, F.col("set") == F.col("set_")).drop("set_"), tile)
        return tiles.mapInArrow(_candidates(percent, apart), "a bigint, b bigint, tree bigint").distinct()

    def sets_met(share: int, parts: DataFrame | None) -> DataFrame:
        met = _sets_met(indexed, words, bands, share)
        met = met.withColumn("part", F.col("a")) if parts is None else _across_parts(with_parts(met, parts, "a"))
        return written_table(met, "sets-met")

    def search(shares: range, parts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Pairs to check among sets of different parts that share a key, and the trees that they link."""
        met = reduce(DataFrame.union, (sets_met(share, parts) for share in shares))
        few = _near_enough(classes, met.where("key is null").select("a", "b").distinct(), percent)
        members = met.where("key is not null").select("key", F.col("a").alias("set"), "part", "together").distinct()
        closest = written_table(compared(members, apart=False), "closest-pairs")
        pairs = written_table(closest.where("b is not null").select("a", "b").union(few).distinct(), "close-pairs")
        return pairs, closest.where("b is null").select(F.col("tree").alias("key"), F.col("a").alias("set"))

    checked, trees = search(range(1))
    found = components(written_table(_confirmed(docs, classes, checked, words, percent), "set-links"))
    pairs, more_trees = search(range(1, 1 + _SHARES), written_table(parts_by(found), "set-parts"))
    pairs = written_table(pairs.join(checked, ["a", "b"], "left_anti"), "close-pairs")
    links = written_table(_confirmed(docs, classes, pairs, words, percent), "set-links")
    found = components(found.toDF("a", "b").union(links))

    trees = with_parts(trees.union(more_trees).distinct(), parts_by(found), "set")
    torn = trees.groupBy(F.col("key").alias("key_")).agg(F.min("part").alias("lo"), F.max("part").alias("hi"), F.count("*").alias("together"))
    trees = trees.join(torn.where("lo < hi").select("key_", "together"), F.col("key") == F.col("key_")).drop("key_")
    missed = compared(trees, apart=True).select("a", "b").join(checked.union(pairs), ["a", "b"], "left_anti")
    more = written_table(_confirmed(docs, classes, written_table(missed, "pairs-apart"), words, percent), "set-links")
    if more.take(1):
        found = components(found.toDF("a", "b").union(more))

    named = every.join(found, every["id"] == found["node"], "left").select(
        "set", "set2", F.coalesce("component", "id").alias("component")
    )
    return described.join(named, ["set", "set2"], "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without all but the document of smallest id of each group of similar documents.

    Columns and rows are otherwise unchanged; documents without text or id stay.
    """
    groups = similar_documents(docs, id_column, text_column, words, percent)
    gone = written_table(groups.where(F.col(f"`{id_column}`") != F.col("component_id")).select(f"`{id_column}`"), "near-copies")
    return rows_without(docs, id_column, gone)
