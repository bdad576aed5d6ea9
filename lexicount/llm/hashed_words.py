"""Words of many texts at once as 64-bit hashes, taken straight from Arrow string buffers.

A text is split at separator bytes and every word is hashed from its UTF-8
bytes.  All steps are numpy operations
over the whole batch, so no Python object exists per word, and texts of any
length are read in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but digits and letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

#: Texts in one part at most.
_MOST_ROWS = 500
_ODD = 0xD6E8FEB86659FD93
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=8)
def _byte_codes(separators: bytes, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    codes = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
    if fold:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes, codes != 0


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd constant and of its inverse modulo 2**64."""
    out = []
    for base in (_ODD, pow(_ODD, -1, 1 << 64)):
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        out.append(np.multiply.accumulate(table))
    return out[0], out[1]


@dataclass
class HashedWords:
    """Word hashes of consecutive texts; text i owns ``hashes[bounds[i]:bounds[i + 1]]``.

    ``first`` and ``last`` are the places of each word's first and last byte.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    first: np.ndarray | None = None
    last: np.ndarray | None = None

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i] : self.bounds[i + 1]]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset at which each text starts (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each part hold about ``size`` bytes.

    This bounds the working arrays; a longer text forms a part of its own.
    """
    for batch in batches:
        _, offsets = text_buffers(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
            end = min(max(end, begin + 1), begin + _MOST_ROWS, batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def hashed_words(texts: pa.Array, separators: bytes, fold: bool = True) -> HashedWords:
    """Hash every word of every text; null and empty texts have no words.

    With ``fold``, ``A``-``Z`` count as ``a``-``z``.
    """
    data, offsets = text_buffers(texts)
    if not len(data):
        return HashedWords(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    codes, inside_table = _byte_codes(separators, fold)
    inside = inside_table[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _powers(1 << max(20, int(len(data) - 1).bit_length()))
    sums = codes[data]
    sums *= up[: len(data)]
    before = codes[data[first]] * up[first]
    np.cumsum(sums, out=sums)
    hashes = (sums[last] - sums[first] + before) * down[first]
    hashes = mixed(hashes + (last - first + 1).astype(np.uint64) * _GOLDEN)
    return HashedWords(hashes, np.searchsorted(first, offsets), first, last)


def sequences(words: HashedWords, length: int) -> HashedWords:
    """Hashes of every run of ``length`` words within a text; a shorter text with words is one run."""
    hashes, bounds = words.hashes, words.bounds
    sizes = np.diff(bounds)
    whole = np.maximum(len(hashes) - length + 1, 0)
    runs = np.zeros(whole, dtype=np.uint64)
    for k in range(length if whole else 0):
        runs *= np.uint64(_ODD)
        runs += hashes[k : k + whole]
    counts = np.where(sizes >= length, sizes - length + 1, np.minimum(sizes, 1))
    out_bounds = np.concatenate((np.zeros(1, np.int64), np.cumsum(counts)))
    out = np.empty(out_bounds[-1], dtype=np.uint64)
    long = np.repeat(sizes >= length, counts)
    out[long] = runs[(np.arange(len(out)) - np.repeat(out_bounds[:-1] - bounds[:-1], counts))[long]]
    for i in np.flatnonzero((sizes > 0) & (sizes < length)):
        value = sizes[i : i + 1].astype(np.uint64)
        for word in words.of(i):
            value = mixed(value * np.uint64(_ODD) + word)
        out[out_bounds[i]] = value[0]
    return HashedWords(mixed(out), out_bounds)
