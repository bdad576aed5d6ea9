"""Letter n-grams of words: counting them, and Kneser-Ney models over the counts.

An n-gram is a letter (or the word's end) with up to four bytes before it, none
from before the word's start.  It is held as one integer, the latest byte
lowest, so that shorter n-grams are its lower bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lexicount.llm.hashed_words import NOT_ALPHANUMERIC, hashed_words, text_buffers

ORDER = 5
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32


class WordGrams:
    """The distinct words of a batch of texts and their n-grams."""

    def __init__(self, texts: pa.Array, separators: bytes = NOT_ALPHANUMERIC, fold: bool = True):
        words = hashed_words(texts, separators, fold)
        self.bounds = words.bounds
        self.sizes = np.diff(words.bounds)
        _, at, self.word = np.unique(words.hashes, return_index=True, return_inverse=True)
        if not len(at):
            self.grams, self.owner = np.zeros(0, np.int64), np.zeros(0, np.int64)
            return
        data, _ = text_buffers(texts)
        lengths = words.last[at] - words.first[at] + 1
        # Each word between spaces, after a gap that keeps its neighbours out of its n-grams.
        wide = lengths + ORDER + 1
        begin = np.cumsum(wide) - wide
        self.owner = np.repeat(np.arange(len(at)), lengths)
        inside = np.arange(len(self.owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        flat = np.zeros(int(wide.sum()), np.int64)
        flat[begin[self.owner] + ORDER + inside] = (_LOWER if fold else _SAME)[data[words.first[at][self.owner] + inside]]
        flat[begin + ORDER - 1] = 32
        flat[begin + wide - 1] = 32
        ends = np.concatenate((begin[self.owner] + ORDER + inside, begin + wide - 1))
        self.owner = np.concatenate((self.owner, np.arange(len(at))))
        self.grams = sum(flat[ends - k] << (8 * k) for k in range(ORDER))

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams of all texts and how often each occurs."""
        grams, at = np.unique(self.grams, return_inverse=True)
        return grams, np.bincount(at, np.bincount(self.word)[self.owner], len(grams)).astype(np.int64)


def _discounts(counts: np.ndarray, modified: bool) -> np.ndarray:
    """What each count gives up to n-grams that were not seen."""
    one, two, three, four = ((counts == k).sum() for k in range(1, 5))
    if not modified or not (one and two and three):
        return np.where(counts > 0, 0.75, 0.0)
    share = one / (one + 2 * two)
    steps = [0.0, 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    taken = np.clip(steps, 0.1, None)[np.minimum(counts, 3).astype(int)]
    return np.where(counts > 0, np.minimum(taken, counts), 0.0)


class KneserNey:
    """Interpolated Kneser-Ney models of several classes over one set of n-grams.

    ``counts[c]`` are the occurrences of ``grams`` in class c.  Lower orders
    count in how many contexts an n-gram occurs; the lowest order pools the
    counts of all classes, so that a letter no class knows better is equally
    likely in each.  ``modified`` models discount n-grams seen once, twice and
    more often by different amounts, estimated from how many there are of each.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, modified: bool = False):
        self.levels = []
        grams = np.concatenate((grams, np.zeros(1, np.int64))) if not len(grams) else grams
        counts = counts if counts.shape[1] else np.zeros((len(counts), 1))
        for order in range(1, ORDER + 1):
            known, at = np.unique(grams & ((1 << 8 * order) - 1), return_inverse=True)
            weights = counts if order == ORDER else counts > 0
            n = np.array([np.bincount(at, w.astype(float), len(known)) for w in weights])
            contexts, context = np.unique(known >> 8, return_inverse=True)
            total = np.array([np.bincount(context, w, len(contexts)) for w in n])
            taken = np.array([_discounts(w, modified) for w in n])
            saved = np.array([np.bincount(context, w, len(contexts)) for w in taken])
            left = np.where(total > 0, saved / np.maximum(total, 1), 1.0)
            if order == 1:
                pooled = n.sum(axis=0)
                chance = np.tile((pooled + 0.5) / (pooled.sum() + 128), (len(n), 1))
                left = np.full_like(left, 0.5 / (pooled.sum() + 128))
            else:
                lower_known, lower = self.levels[-1][:2]
                backoff = lower[:, np.searchsorted(lower_known, known & ((1 << 8 * (order - 1)) - 1))]
                chance = (n - taken) / np.maximum(total, 1)[:, context] + left[:, context] * backoff
            self.levels.append((known, chance, contexts, left))

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        """Natural log-probability of each n-gram's last letter after the others, one row per class."""
        out = None
        for order, (known, chance, contexts, left) in enumerate(self.levels, 1):
            short = grams & ((1 << 8 * order) - 1)
            at = np.minimum(np.searchsorted(known, short), len(known) - 1)
            where = np.minimum(np.searchsorted(contexts, short >> 8), len(contexts) - 1)
            rest = np.where(contexts[where] == short >> 8, left[:, where], 1.0)
            out = np.where(known[at] == short, chance[:, at], rest if out is None else rest * out)
        return np.log(out)
