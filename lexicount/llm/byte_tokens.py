"""Byte-level BPE encoding and decoding of document tables, by walking a trie of the distinct words.

The last token of a word's encoding depends only on the bytes read so far, and
what comes before that token is the encoding of the shorter prefix.  So one
state per trie node, the last token of the prefix it stands for, is enough to
encode every word: a depth-first walk finds the states, and following the last
tokens back from a word's end gives its ids.  Words that begin alike share the
states of their common prefix, which are computed once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lexicount.llm.hashed_words import slices

#: How this kind of tokenizer cuts a text into words before any merge; the most frequent kind comes first.
_WORD = regex.compile(r" ?\p{L}++| ?\p{N}++|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
#: The same for texts of Latin letters, whose classes the quicker ``re`` can spell out, and what other texts contain.
_LATIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^ \t-\rA-Za-z0-9À-ÖØ-öø-ɏ]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
_NOT_LATIN = re.compile("[^\x00-\x1b -~À-ɏ\u2010-\u2027€]")
_NEVER = 1 << 40
#: Marks a special token among the words; no text holds this lone surrogate.
_MARK = "\udc00"
#: Encoded words, and judged pairs of tokens, that a task remembers before it starts afresh.
_REMEMBERED = 300_000
_PAIRS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in vocabulary files.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class ByteModel:
    """Tokens and merges of a byte-level BPE vocabulary file (``tokenizer.json``).

    Supports files without normalisation, prefix space or post-processing whose
    merges come in the order of their ids; others are refused.
    """

    def __init__(self, path: str):
        content = Path(path).read_bytes()
        self.digest = hashlib.sha256(content).hexdigest()
        file = json.loads(content)
        model, cut = file["model"], file["pre_tokenizer"] or {}
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or file["normalizer"] or not plain:
            raise ValueError(f"{path}: only plain byte-level BPE vocabularies are supported")

        letters = byte_letters()
        vocabulary = model["vocab"]
        added = {t["content"]: t["id"] for t in file["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in file["added_tokens"]):
            raise ValueError(f"{path}: special tokens that take in their surroundings are not supported")
        self.special = added
        self.size = max([*vocabulary.values(), *added.values()]) + 1
        self.surface = [b""] * self.size
        for token, i in vocabulary.items():
            self.surface[i] = bytes(letters[c] for c in token)
        for token, i in added.items():
            self.surface[i] = token.encode()

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: For each token the turn of the merge that makes it (-1: a single byte) and its two halves.
        self.made = [-1] * self.size
        self.halves = [(0, 0)] * self.size
        self.turns: dict[int, int] = {}
        for turn, (left, right) in enumerate(merges):
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if max(self.made[a], self.made[b]) >= turn or self.made[whole] >= 0:
                raise ValueError(f"{path}: merges must follow those that make their parts")
            self.made[whole], self.halves[whole], self.turns[a * self.size + b] = turn, (a, b), turn

        #: Tokens that their own bytes are encoded to; no text yields any other.
        self.ids: dict[bytes, int] = {}
        for i in sorted(set(vocabulary.values()) - set(added.values()), key=self.made.__getitem__):
            a, b = self.halves[i]
            made = self.made[i]
            if made < 0 or (self.surface[a] in self.ids and self.surface[b] in self.ids and self.stay_apart(a, b, made)):
                self.ids[self.surface[i]] = i

    def stay_apart(self, left: int, right: int, before: int = _NEVER) -> bool:
        """Whether no merge whose turn comes before ``before`` joins the bytes of two neighbouring tokens.

        Both tokens are taken apart again, the one made later first.  At each
        step the two symbols at the border exist side by side until either is
        merged into its own token; of equal merges the leftmost comes first.
        """
        made, halves, turns, size = self.made, self.halves, self.turns, self.size
        until_left = until_right = before
        while True:
            turn = turns.get(left * size + right, _NEVER)
            if turn < until_left and turn <= until_right:
                return False
            if made[left] > made[right]:
                until_left, left = made[left], halves[left][1]
            elif made[right] >= 0:
                until_right, right = made[right], halves[right][0]
            else:
                return True

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")


def _cut(text: str) -> list[str]:
    """The words of a text, with the spaces before them."""
    return (_WORD if _NOT_LATIN.search(text) else _LATIN_WORD).findall(text)


class ByteEncoder:
    """Encodes texts with a model, and remembers the words it has encoded."""

    _last: ByteEncoder | None = None

    def __init__(self, model: ByteModel):
        self.model = model
        self.apart: dict[int, bool] = {}
        #: A state stands for the longest end of what was read that begins a token; with it go all tokens that end there.
        self.starts = {token[:k] for token in model.ids for k in range(1, len(token) + 1)}
        self.states, self.read, self.endings = {b"": 0}, [b""], [[]]
        self.steps: dict[int, int] = {}
        special = "|".join(map(regex.escape, sorted(model.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None
        self._forget()

    @classmethod
    def of(cls, model: ByteModel) -> ByteEncoder:
        """The worker's encoder for this model, kept from one task to the next."""
        if cls._last is None or cls._last.model.digest != model.digest:
            cls._last = cls(model)
        return cls._last

    def _forget(self) -> None:
        self.known: dict[str, int] = {_MARK + text: at for at, text in enumerate(self.model.special)}
        self.ids = np.array(list(self.model.special.values()), dtype=np.int32)
        self.bounds = np.arange(len(self.ids) + 1)

    def _step(self, state: int, byte: int) -> int:
        """The state after one more byte, worked out once for each pair of state and byte."""
        text = self.read[state] + bytes((byte,))
        while text not in self.starts:
            text = text[1:]
        after = self.states.setdefault(text, len(self.read))
        if after == len(self.read):
            ids = self.model.ids
            self.read.append(text)
            self.endings.append([(len(text) - k, ids[text[k:]]) for k in range(len(text)) if text[k:] in ids])
        self.steps[state << 8 | byte] = after
        return after

    def encode_words(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Ids of all words in one list and the number of ids of each word.

        In byte order, words list the leaves of their trie depth first: what
        holds for the path to the previous word's branching point still does.
        A prefix ends in the one token that stays apart from the token before.
        """
        surface, size, apart, steps, endings = self.model.surface, self.model.size, self.apart, self.steps, self.endings
        coded = [word.encode("utf-8", "surrogatepass") for word in words]
        found: list[list[int]] = [[]] * len(words)
        last, states, before = [-1], [0], b""
        for at in sorted(range(len(words)), key=coded.__getitem__):
            word = coded[at]
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :], states[shared + 1 :]
            state = states[shared]
            for end in range(shared, len(word)):
                byte = word[end]
                after = steps.get(state << 8 | byte)
                state = self._step(state, byte) if after is None else after
                for length, token in endings[state]:
                    begin = end + 1 - length
                    if not begin:
                        break
                    pair = last[begin] * size + token
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self.model.stay_apart(last[begin], token)
                    if fits:
                        break
                last.append(token)
                states.append(state)
            end, ids = len(word), []
            while end:
                ids.append(last[end])
                end -= len(surface[last[end]])
            found[at] = ids[::-1]
            before = word
        if len(apart) > _PAIRS:
            apart.clear()
        return [i for ids in found for i in ids], [len(ids) for ids in found]

    def _words(self, text: str, special: bool) -> list[str]:
        if not special or self.special is None or not self.special.search(text):
            return _cut(text)
        parts = self.special.split(text)
        return [word for k, part in enumerate(parts) for word in ([_MARK + part] if k % 2 else _cut(part))]

    def encode(self, texts: list[str | None], special: bool = True) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none.

        With ``special``, the strings of special tokens in a text become those
        tokens; otherwise they are ordinary text.
        """
        if len(self.known) > _REMEMBERED:
            self._forget()
        split = [self._words(text, special) if text else [] for text in texts]
        new = list(set().union(*split).difference(self.known))
        if new:
            ids, counts = self.encode_words(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.bounds = np.concatenate((self.bounds, np.cumsum(counts) + len(self.ids)))
            self.ids = np.concatenate((self.ids, np.array(ids, dtype=np.int32)))
        return [self._joined(words) for words in split]

    def _joined(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0, np.int32)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        begins, counts = self.bounds[at], self.bounds[at + 1] - self.bounds[at]
        ends = np.cumsum(counts)
        return self.ids[np.repeat(begins - ends + counts, counts) + np.arange(ends[-1])]


def encode_documents(
    docs: DataFrame, model: ByteModel, id_column: str = "doc_id", text_column: str = "text", decode: bool = False
) -> DataFrame:
    """Encode every whole text; returns the id column and ``token_ids``.

    With ``decode`` the text that the ids stand for is added as ``decoded``; it
    equals the input.  Strings of special tokens inside a text become those
    tokens.  Null and empty texts have no ids (an empty array, never null).
    Rows are independent: repeated rows and null ids pass through, and other
    columns are ignored.
    """
    docs = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder.of(model)
        for part in slices(batches, "text"):
            ids = encoder.encode(part.column("text").to_pylist())
            bounds = np.concatenate((np.zeros(1, np.int64), np.cumsum([len(x) for x in ids])))
            columns = [part.column("id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(ids)))]
            if decode:
                columns.append(pa.array([model.decode(x.tolist()) for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "token_ids", "decoded"][: len(columns)])

    schema = f"id {kind}, token_ids array<int>" + ", decoded string" * decode
    return docs.mapInArrow(run, schema).withColumnRenamed("id", id_column)
