"""Which tokens of one tokenizer stand for which tokens of another, text by text and over a corpus.

Both tokenizers cut the same bytes.  Where tokens of both end at one place, the
text can be cut; between two such places lies the smallest group of tokens that
cover the same bytes.  The cuts are found by divide and conquer: the shared end
nearest to the middle of an interval, looked up by bisection, splits it in two,
and an interval without one is a group.  All open intervals of a batch take
their next step together.

How often two tokens are linked over the whole corpus is counted in Spark.  The
counts return to the documents in two ways: the few most frequent pairs, whose
number has a fixed bound, as a broadcast table, and all others through a join,
in which no pair is frequent enough to burden one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.byte_tokens import ByteEncoder, ByteModel
from lexicount.llm.hashed_words import slices
from lexicount.llm.piece_tokens import PieceEncoder, PieceModel
from lexicount.sources.locations import written_table

#: Pairs that are broadcast at most.
FREQUENT = 1 << 17
#: A group with more links than this is counted by its distinct tokens.
_LARGE = 1 << 12
#: Bytes of text that are aligned at once.
_SLICE = 1 << 20


def shared_ends(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Places in ``ends`` of the values that ``others`` has too; both ascend strictly."""
    found = np.zeros(len(ends), dtype=bool)
    low, high = np.zeros(min(len(ends), 1), np.int64), np.full(min(len(ends), 1), len(ends), np.int64)
    left = right = (low + high) // 2  # from left up to right, no end is shared
    while len(low):
        ahead = (right < high) & ((right - low <= high - left) | (left == low))
        at = np.where(ahead, right, left - 1)
        near = np.minimum(np.searchsorted(others, ends[at]), len(others) - 1) if len(others) else None
        hit = others[near] == ends[at] if near is not None else np.zeros(len(at), dtype=bool)
        found[at[hit]] = True
        left, right = left - ~ahead, right + ahead
        miss = ~hit & ((left > low) | (right < high))
        # A hit leaves what lies before and behind the places already looked at; in their order, look-ups stay close together.
        begins = np.stack((low[hit], right[hit]), axis=1).ravel()
        stops = np.stack((left[hit], high[hit]), axis=1).ravel()
        begins, stops = begins[begins < stops], stops[begins < stops]
        middle = (begins + stops) // 2
        low, high = np.concatenate((low[miss], begins)), np.concatenate((high[miss], stops))
        left, right = np.concatenate((left[miss], middle)), np.concatenate((right[miss], middle))
    return np.flatnonzero(found)


def _spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``begins[k]`` and on, ``counts[k]`` of them, for each k."""
    return np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class TokenGroups:
    """Groups of the tokens of consecutive texts, whose bytes both tokenizers cover completely."""

    def __init__(self, first: list[np.ndarray], second: list[np.ndarray], lengths: tuple[np.ndarray, np.ndarray]):
        self.sizes = [np.array([len(ids) for ids in side], dtype=np.int64) for side in (first, second)]
        self.tokens = [np.concatenate([*side, np.zeros(0, np.int32)]).astype(np.int64) for side in (first, second)]
        ends = [np.cumsum(length[ids]) for length, ids in zip(lengths, self.tokens, strict=True)]
        last = shared_ends(*ends)
        lasts = last, np.searchsorted(ends[1], ends[0][last])
        #: Place behind each group's last token and number of its tokens, for both sides.
        self.ends = [at + 1 for at in lasts]
        self.counts = [np.diff(at, prepend=0) for at in self.ends]
        bounds = np.searchsorted(self.ends[0], np.cumsum(self.sizes[0]), side="right")
        self.groups = np.diff(bounds, prepend=0)
        self.text = np.repeat(np.arange(len(first)), self.groups)

    def links(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text its linked pairs, as ``first * size + second``, and how often they are linked there."""
        one, other = self.counts
        begins = [end - count for end, count in zip(self.ends, self.counts, strict=True)]
        small = one * other <= _LARGE
        counts = (one * other)[small]
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        width = np.repeat(other[small], counts)
        a = self.tokens[0][np.repeat(begins[0][small], counts) + inside // width]
        b = self.tokens[1][np.repeat(begins[1][small], counts) + inside % width]
        texts, pairs, times = [np.repeat(self.text[small], counts)], [a * size + b], [np.ones(len(a), np.int64)]
        for k in np.flatnonzero(~small):
            (a, of_a), (b, of_b) = (
                np.unique(ids[begin[k] : end[k]], return_counts=True) for ids, begin, end in zip(self.tokens, begins, self.ends, strict=True)
            )
            pairs.append(np.add.outer(a * size, b).ravel())
            times.append(np.multiply.outer(of_a, of_b).ravel())
            texts.append(np.full(len(pairs[-1]), self.text[k]))
        text, pair, time = (np.concatenate(x) for x in (texts, pairs, times))
        order = np.lexsort((pair, text)) if len(pairs) > 1 else np.argsort(text << 40 | pair, kind="stable")
        text, pair, time = text[order], pair[order], time[order]
        new = np.ones(len(pair), dtype=bool)
        new[1:] = (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])
        starts = np.flatnonzero(new)
        return np.searchsorted(text[starts], np.arange(len(self.groups) + 1)), pair[starts], np.add.reduceat(time, starts) if len(starts) else time

    def written(self, numerals: list[str]) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``, from numerals that end in ``,``, ``|`` and ``;``."""
        one, other = self.counts
        codes = np.zeros(len(self.tokens[0]) + len(self.tokens[1]), dtype=np.int64)
        for side, before, mark in ((0, self.ends[1] - other, 1), (1, self.ends[0], 2)):
            code = self.tokens[side] * 3
            code[self.ends[side] - 1] += mark
            codes[np.arange(len(code)) + np.repeat(before, self.counts[side])] = code
        pieces = list(map(numerals.__getitem__, codes.tolist()))
        stops = np.cumsum(self.sizes[0] + self.sizes[1]).tolist()
        return ["".join(pieces[begin:end])[:-1] for begin, end in zip([0, *stops], stops, strict=False)]


def align_documents(docs: DataFrame, first: ByteModel, second: PieceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every whole text.

    ``first`` encodes a space and the text, as ``second`` adds a space itself.
    Strings of special tokens inside a text are ordinary text.  Returns the id
    column; ``token_groups``, as ``a1,a2|b1;a3|b2,b3`` with the ids of both
    sides in order; ``n_a``, ``n_b`` and ``n_groups``; and the distinct pairs of
    tokens that share a group, ``links`` (``a`` times the size of the second
    vocabulary, plus ``b``), with their number in ``times``.

    Null and empty texts, and texts that either tokenizer does not keep byte for
    byte, have no tokens: an empty string, zeros and empty arrays.  Repeated rows
    and null ids pass through; other columns are ignored.
    """
    docs = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    narrow = first.size * second.size < 1 << 31

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = ByteEncoder.of(first), PieceEncoder.of(second)
        lengths = tuple(np.array(list(map(len, model.surface)), dtype=np.int64) for model in (first, second))
        numerals = [f"{i}{mark}" for i in range(max(first.size, second.size)) for mark in ",|;"]
        nothing = np.zeros(0, np.int32)
        for part in slices(batches, "text", _SLICE):
            texts = [f" {text}" if text else None for text in part.column("text").to_pylist()]
            one = encoders[0].encode(texts, special=False)
            other = [ids[:-1] for ids in encoders[1].encode([text and text[1:] for text in texts])]
            for k, text in enumerate(texts):
                # Byte-level tokens always keep the text.
                if text and b"".join(map(second.surface.__getitem__, other[k].tolist())) != text.encode():
                    one[k] = other[k] = nothing
            groups = TokenGroups(one, other, lengths)
            bounds, pairs, times = groups.links(second.size)
            bounds = pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(groups.written(numerals), pa.string()),
                    *(pa.array(x) for x in (*groups.sizes, groups.groups)),
                    pa.ListArray.from_arrays(bounds, pa.array(pairs, pa.int32() if narrow else pa.int64())),
                    pa.ListArray.from_arrays(bounds, pa.array(times)),
                ],
                ["id", "token_groups", "n_a", "n_b", "n_groups", "links", "times"],
            )

    link = "int" if narrow else "bigint"
    schema = f"id {kind}, token_groups string, n_a bigint, n_b bigint, n_groups bigint, links array<{link}>, times array<bigint>"
    return docs.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def with_link_counts(aligned: DataFrame, second_size: int, frequent: int = FREQUENT) -> DataFrame:
    """Weigh the links of each document by the number of documents that hold the same pair.

    ``aligned`` has ``links`` and ``times`` of :func:`align_documents` and any
    other columns; every row counts as a document.  In their place come
    ``n_links``; ``n_best``, the links whose pair is the most widespread one of
    its first token, ties included; and ``count_sum``, the sum of the pairs'
    document counts over all links.  At most ``frequent`` pairs are broadcast;
    the result does not depend on it.
    """
    rows = written_table(aligned.withColumn("__row", F.monotonically_increasing_id()), "token-links")
    counts = written_table(rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), "link-counts")
    token = F.floor(F.col("link") / second_size).alias("token")
    best = counts.groupBy(token).agg(F.max("n").alias("most"))  # a row for each token of the first vocabulary at most
    counts = counts.select("link", "n", token).join(F.broadcast(best), "token")
    counts = counts.select("link", "n", (F.col("n") == F.col("most")).cast("bigint").alias("best"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = F.col("n") * frequent > total  # true for fewer than ``frequent`` pairs, since their counts add up to ``total``

    links = rows.select("__row", F.explode(F.arrays_zip("links", "times")).alias("__link"))
    links = links.select("__row", F.col("__link.links").alias("link"), F.col("__link.times").alias("times"))
    sums = [F.sum("times").alias("n_links"), F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    known = F.broadcast(counts.where(often))
    near = links.join(known, "link").groupBy("__row").agg(*sums)
    far = links.join(known, "link", "left_anti").join(counts.where(~often), "link").groupBy("__row").agg(*sums)
    names = ["n_links", "n_best", "count_sum"]
    weights = near.union(far).groupBy("__row").agg(*(F.sum(n).alias(n) for n in names))
    kept = [rows[f"`{c}`"] for c in aligned.columns if c not in ("links", "times")]
    return rows.join(weights.withColumnRenamed("__row", "__same"), F.col("__row") == F.col("__same"), "left").select(
        *kept, *(F.coalesce(n, F.lit(0)).alias(n) for n in names)
    )
