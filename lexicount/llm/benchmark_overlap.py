"""Find and remove documents that contain passages of a benchmark.

Documents are read in shards of a few megabytes.  Each shard gets a word-level
suffix array over the places where a benchmark passage could start, and every
window of the benchmark is binary-searched in it.  Matches that continue each
other are joined into the longest verbatim passages, with their places in the
document and in the benchmark item.

The benchmark is the fixed query set: it is read once, in blocks of bounded
size, and each block goes over all documents in the same pass.  Documents are
not shuffled, and their whole texts are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.llm.hashed_words import NOT_ALPHANUMERIC, HashedWords, hashed_words, slices

#: Characters of benchmark text that travel to the tasks together.
BLOCK_CHARS = 4_000_000
_MATCH = "struct<item:string,item_word:bigint,doc_word:bigint,n_words:bigint>"


class _Windows:
    """All windows of one length, in the order of their words, with the items they come from."""

    def __init__(self, codes: list[tuple[int, np.ndarray]], length: int, vocabulary: int):
        self.length, self.base = length, vocabulary + 1
        steps = [c[:-1] * self.base + c[1:] for _, c in codes]
        self.steps = np.unique(np.concatenate(steps)) if length > 1 else np.unique(np.concatenate([c for _, c in codes]))
        texts, items, places = [], [], []
        for item, code in codes:
            keys, first = np.unique(suffixes(code, np.arange(len(code) - length + 1), length), return_index=True)
            texts.append(keys)
            items.append(np.full(len(keys), item))
            places.append(first)
        texts = np.concatenate(texts)
        order = np.argsort(texts, kind="stable")
        self.items, self.places = np.concatenate(items)[order], np.concatenate(places)[order]
        self.texts, begins = np.unique(texts[order], return_index=True)
        self.bounds = np.append(begins, len(order))

    def starts(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places from which ``length`` words follow each other as they do somewhere in the benchmark."""
        if self.length == 1:
            return np.flatnonzero(_among(codes, self.steps))
        known = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0) & ~ends[:-1])
        known = known[_among(codes[known] * self.base + codes[known + 1], self.steps)]
        need = self.length - 1
        if len(known) < need:
            return known[:0]
        return known[: len(known) - need + 1][known[need - 1 :] - known[: len(known) - need + 1] == need - 1]


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def suffixes(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` words of each suffix as fixed-width bytes that sort as the words do."""
    words = np.lib.stride_tricks.sliding_window_view(codes.astype(">u4"), length)[starts]
    return np.ascontiguousarray(words).view(f"S{4 * length}").ravel()


class PassageIndex:
    """Windows of a block of benchmark items, ready to be searched in shards of documents."""

    def __init__(self, items: list[str | None], texts: list[str | None], window: int):
        words = hashed_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        self.items = items
        self.vocabulary = np.unique(words.hashes)
        codes = np.searchsorted(self.vocabulary, words.hashes) + 1
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for i in range(len(items)):
            own = codes[words.bounds[i] : words.bounds[i + 1]]
            if len(own):
                by_length.setdefault(min(window, len(own)), []).append((i, own))
        self.windows = [_Windows(own, length, len(self.vocabulary)) for length, own in sorted(by_length.items())]

    def search(self, words: HashedWords) -> np.ndarray:
        """Longest verbatim matches as rows of (text, item, place in item, place in text, words)."""
        found = [np.zeros((0, 5), np.int64)]
        if not len(words.hashes) or not self.windows:
            return found[0]
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        codes = np.where(self.vocabulary[at] == words.hashes, at + 1, 0)
        ends = np.zeros(len(codes), dtype=bool)
        ends[words.bounds[1:][words.bounds[1:] > 0] - 1] = True
        for group in self.windows:
            starts = group.starts(codes, ends)
            if not len(starts):
                continue
            texts = suffixes(codes, starts, group.length)
            array = np.argsort(texts, kind="stable")
            low = np.searchsorted(texts, group.texts, "left", sorter=array)
            high = np.searchsorted(texts, group.texts, "right", sorter=array)
            window = np.repeat(np.arange(len(low)), high - low)
            place = starts[array[np.arange(len(window)) - np.repeat(np.cumsum(high - low) - high, high - low)]]
            items = np.diff(group.bounds)[window]
            entry = np.arange(items.sum()) - np.repeat(np.cumsum(items) - items - group.bounds[window], items)
            found.append(self._joined(words, group, entry, np.repeat(place, items)))
        return np.concatenate(found)

    @staticmethod
    def _joined(words: HashedWords, group: _Windows, entry: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Join windows that follow each other both in the item and in the text."""
        if not len(entry):
            return np.zeros((0, 5), np.int64)
        item, inside = group.items[entry], group.places[entry]
        order = np.lexsort((place, place - inside, item))
        item, inside, place = item[order], inside[order], place[order]
        new = np.ones(len(place), dtype=bool)
        new[1:] = (item[1:] != item[:-1]) | (place[1:] - place[:-1] != 1) | (inside[1:] - inside[:-1] != 1)
        first = np.flatnonzero(new)
        text = np.searchsorted(words.bounds, place[first], side="right") - 1
        length = np.diff(np.append(first, len(place))) + group.length - 1
        return np.column_stack((text, item[first], inside[first], place[first] - words.bounds[text], length))


def _search(index: PassageIndex, text_column: str):
    """Fill ``__n_words`` and add the block's matches to ``__matches``; all other columns pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            words = hashed_words(part.column(text_column), NOT_ALPHANUMERIC)
            matches = part.column("__matches").to_pylist()
            for text, item, *numbers in index.search(words).tolist():
                matches[text].append(dict(zip(("item", "item_word", "doc_word", "n_words"), (index.items[item], *numbers), strict=True)))
            columns = {name: part.column(name) for name in part.schema.names}
            columns["__n_words"] = pa.array(np.diff(words.bounds), pa.int64())
            columns["__matches"] = pa.array(matches, part.schema.field("__matches").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list]]:
    items, texts, size = [], [], 0
    for item, text in benchmark.toLocalIterator():
        items.append(item)
        texts.append(text)
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield items, texts
            items, texts, size = [], [], 0
    yield items, texts


def with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 13,
) -> DataFrame:
    """``docs`` with its word count and its verbatim matches with the benchmark.

    A word is a run of characters other than ASCII punctuation, space and
    control characters, with ``A``-``Z`` read as ``a``-``z``.  A match covers
    at least ``window`` consecutive words of an item, or all words of a shorter
    item.  Adds ``__n_words``, ``__matches`` (item, place in item, place in
    document, words), and ``__n_hit``, the document's words inside any match.

    Null and empty texts have no words and no matches, on either side.  Items
    that repeat an id count as one; an item without an id still marks words.
    """
    queries = benchmark.select(F.col(f"`{item_column}`").cast("string"), F.col(f"`{item_text_column}`"))
    out = docs.withColumns({"__n_words": F.lit(0).cast("bigint"), "__matches": F.array().cast(f"array<{_MATCH}>")})
    schema = out.schema
    for items, texts in _blocks(queries):
        out = out.mapInArrow(_search(PassageIndex(items, texts, window), text_column), schema)
    places = F.transform("__matches", lambda m: F.sequence(m["doc_word"], m["doc_word"] + m["n_words"] - 1))
    return out.withColumn("__n_hit", F.size(F.array_distinct(F.flatten(places))).cast("bigint"))


def is_contaminated(share: int = 20) -> Column:
    """Whether one word in ``share`` or more of a document with matches lies inside them."""
    return (F.col("__n_hit") > 0) & (F.col("__n_hit") * share >= F.col("__n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = 13) -> DataFrame:
    """The documents that do not owe a twentieth or more of their words to the benchmark; columns are unchanged."""
    return with_matches(docs, benchmark, text_column, window=window).where(~is_contaminated()).select(
        *(F.col(f"`{name}`") for name in docs.columns)
    )
