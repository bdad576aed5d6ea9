"""SentencePiece BPE encoding and decoding of document tables, in vectorised merge rounds.

The vocabulary is read from a model file once and travels with the tasks.  In
each batch the symbols of all words not met before lie in one flat array.  A
round looks up the rank of every neighbouring pair, takes the best rank of
each word, merges all its occurrences from left to right, and compacts the
array, until no pair is left.  Words are encoded once and then looked up.
"""

from __future__ import annotations

import codecs
import hashlib
import itertools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexicount.llm.hashed_words import slices

_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_NONE = np.int64(1 << 40)
#: Encoded words that a task remembers before it starts afresh.
_REMEMBERED = 300_000

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """Pieces, pair ranks and byte ids of a SentencePiece BPE model.

    Supports models that keep their input as it is (identity normalisation,
    white space kept, a leading space added), fall back to bytes, and have
    spaces only at the start of pieces; others are refused.
    """

    def __init__(self, path: str):
        import sentencepiece

        content = Path(path).read_bytes()
        self.digest = hashlib.sha256(content).hexdigest()
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(model.get_piece_size())
        normal = model.normalize("ﬁ  ½ ") == f"{_SPACE}ﬁ{_SPACE * 2}½{_SPACE}"
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        pieces = {model.id_to_piece(i): i for i in ids if i not in special}
        if not normal or model.piece_to_id("<0x00>") in (0, model.unk_id()) or any(model.is_unused(i) for i in ids):
            raise ValueError(f"{path}: only byte-fallback models without normalisation are supported")
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError(f"{path}: pieces that continue after a space are not supported")

        self.end = model.eos_id()
        self.size = len(ids)
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.controls = {i for i in ids if model.is_control(i)}
        self.surface = [b"" if model.is_control(i) else model.id_to_piece(i).replace(_SPACE, " ").encode() for i in ids]
        self.surface[model.unk_id()] = " ⁇ ".encode()
        for value, i in enumerate(self.byte_ids.tolist()):
            self.surface[i] = bytes([value])
        self.starts_with_space = {i for piece, i in pieces.items() if piece.startswith(_SPACE)}

        chars = sorted((ord(piece), i) for piece, i in pieces.items() if len(piece) == 1)
        self.chars, self.char_ids = (np.array(x) for x in zip(*chars, strict=True))
        order = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in pieces.values()}, reverse=True))}
        pairs = [
            (pieces[piece[:cut]] * self.size + pieces[piece[cut:]], order[model.get_score(i)], i)
            for piece, i in pieces.items()
            for cut in range(1, len(piece))
            if piece[:cut] in pieces and piece[cut:] in pieces
        ]
        self.pairs, self.ranks, self.merged = (np.array(x, dtype=np.int64) for x in zip(*sorted(pairs), strict=True))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (lower merges first, equal scores share one) and its place in the table."""
        keys = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], _NONE), at

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the bounds of each word in it."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.chars, points), len(self.chars) - 1)
        symbols = np.where(self.chars[at] == points, self.char_ids[at], -1 - points)  # unknown: its code point, below 0
        word = np.repeat(np.arange(len(words)), lengths)
        rank, at = self._ranks(symbols, word, np.arange(len(symbols)))
        done = []
        while len(symbols):
            symbols, word, rank, at, over = self._round(symbols, word, rank, at)
            done.append(over)
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        symbols, word = self._with_bytes(symbols[order], word[order])
        return symbols, np.searchsorted(word, np.arange(len(words) + 1))

    def _ranks(self, symbols, word, places):
        """Ranks of the pairs that begin at ``places``; the last symbol of a word begins none."""
        after = np.minimum(places + 1, len(symbols) - 1)
        inside = (places + 1 < len(symbols)) & (word[after] == word[places])
        return self.pair_ranks(symbols[places], np.where(inside, symbols[after], -1))

    def _round(self, symbols, word, rank, at):
        """One merge round; words without a pair left are taken out."""
        first = np.concatenate((np.ones(1, bool), word[1:] != word[:-1]))
        heads = np.flatnonzero(first)
        best = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(word))))
        over = best == _NONE
        ended = (symbols[over], word[over])

        # Of overlapping occurrences the leftmost merges, then every second one after it.
        place = np.flatnonzero((rank == best) & ~over)
        if len(place):
            run = np.concatenate((np.ones(1, bool), np.diff(place) > 1))
            place = place[(place - place[run][np.cumsum(run) - 1]) % 2 == 0]
            place = self._in_turn(symbols, word, rank, at, place)
            symbols[place] = self.merged[at[place]]
        keep = ~over
        keep[place + 1] = False
        new = np.zeros(len(symbols), dtype=bool)
        new[place] = True
        symbols, word, rank, at, new = symbols[keep], word[keep], rank[keep], at[keep], new[keep]
        new[:-1] |= new[1:]
        changed = np.flatnonzero(new)
        rank[changed], at[changed] = self._ranks(symbols, word, changed)
        return symbols, word, rank, at, ended

    def _in_turn(self, symbols, word, rank, at, place):
        """Leave only a word's first merge where a new pair would have its turn before the other merges."""
        same = word[place][1:] == word[place][:-1]
        many = np.concatenate((same, np.zeros(1, bool))) | np.concatenate((np.zeros(1, bool), same))
        several, owner = place[many], word[place][many]
        if not len(several):
            return place
        new = self.merged[at[several]]
        after = np.minimum(several + 2, len(symbols) - 1)
        right = np.where((several + 2 < len(symbols)) & (word[after] == owner), symbols[after], -1)
        before = np.where((several > 0) & (word[several - 1] == owner), symbols[several - 1], -1)
        touching = np.flatnonzero((np.diff(several) == 2) & (owner[1:] == owner[:-1])) + 1
        before[touching] = new[touching - 1]
        soonest = np.minimum(self.pair_ranks(new, right)[0], self.pair_ranks(before, new)[0])
        early = np.unique(owner[soonest <= rank[several]])
        return place[np.concatenate((np.ones(1, bool), ~same)) | ~np.isin(word[place], early)]

    def _with_bytes(self, symbols, word):
        """Replace unknown characters by the ids of their UTF-8 bytes."""
        unknown = np.flatnonzero(symbols < 0)
        if not len(unknown):
            return symbols, word
        raw = [chr(-1 - s).encode("utf-8", "surrogatepass") for s in symbols[unknown].tolist()]
        counts = np.ones(len(symbols), dtype=np.int64)
        counts[unknown] = [len(r) for r in raw]
        out = np.repeat(symbols, counts)
        out[out < 0] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return out, np.repeat(word, counts)

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids, as the library's ``decode`` gives it."""
        surface = self.surface
        while ids and ids[-1] in self.controls:
            ids = ids[:-1]
        if self.controls.isdisjoint(ids):
            cuts = [-1, len(ids)]
        else:
            cuts = [-1, *(at for at, i in enumerate(ids) if i in self.controls), len(ids)]
        runs = (ids[begin + 1 : end] for begin, end in itertools.pairwise(cuts))
        text = "".join(b"".join([surface[i] for i in run]).decode("utf-8", "each-byte") for run in runs)
        first = next((i for i in ids if surface[i]), None)
        return text[1:] if first in self.starts_with_space else text


class PieceEncoder:
    """Encodes texts with a model, and remembers the words it has encoded."""

    _last: PieceEncoder | None = None

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    @classmethod
    def of(cls, model: PieceModel) -> PieceEncoder:
        """The worker's encoder for this model, kept from one task to the next."""
        if cls._last is None or cls._last.model.digest != model.digest:
            cls._last = cls(model)
        return cls._last

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, followed by the end id; null and empty texts have the end id only."""
        if len(self.known) > _REMEMBERED:
            self._forget()
        known = self.known
        split = [_WORD.findall(_SPACE + text.replace(" ", _SPACE)) if text else [] for text in texts]
        new = list(set().union(*split).difference(known))
        if new:
            ids, bounds = self.model.encode_words(new)
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            self.bounds = np.concatenate((self.bounds, bounds[1:] + len(self.ids)))
            self.ids = np.concatenate((self.ids, ids))
        return [self._joined(words) for words in split]

    def _joined(self, words: list[str]) -> np.ndarray:
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        begins, counts = self.bounds[at], self.bounds[at + 1] - self.bounds[at]
        ends = np.cumsum(counts)
        out = np.full(int(ends[-1]) + 1 if len(words) else 1, self.model.end, dtype=np.int32)
        out[:-1] = self.ids[np.repeat(begins - ends + counts, counts) + np.arange(len(out) - 1)]
        return out


def encode_documents(
    docs: DataFrame, model: PieceModel, id_column: str = "doc_id", text_column: str = "text", decode: bool = False
) -> DataFrame:
    """Encode every whole text; returns the id column and ``token_ids``, which close with the end id.

    With ``decode`` the text that the ids stand for is added as ``decoded``; it
    equals the input but for U+2581, which the vocabulary uses for a space.
    Null and empty texts have the end id only.  Rows are independent: repeated
    rows and null ids pass through, and other columns are ignored.
    """
    docs = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(model)
        for part in slices(batches, "text"):
            ids = encoder.encode(part.column("text").to_pylist())
            bounds = np.concatenate((np.zeros(1, np.int64), np.cumsum([len(x) for x in ids])))
            columns = [part.column("id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(ids)))]
            if decode:
                columns.append(pa.array([model.decode(x.tolist()) for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "token_ids", "decoded"][: len(columns)])

    schema = f"id {kind}, token_ids array<int>" + ", decoded string" * decode
    return docs.mapInArrow(run, schema).withColumnRenamed("id", id_column)
