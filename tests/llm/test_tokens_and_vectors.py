"""Byte-level tokens, token alignment and hard negatives against libraries and brute-force versions."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexicount.llm import byte_tokens
from lexicount.llm.byte_tokens import ByteEncoder, ByteModel, encode_documents
from lexicount.llm.hard_negatives import ResidueMatrix, hard_negatives, primes_for
from lexicount.llm.piece_tokens import PieceModel
from lexicount.llm.token_alignment import align_documents, shared_ends, with_link_counts

LETTERS = ["a", "b", "th", "he", " ", "  ", "\n", "1", "ing", "the", "'s", "'", "!", "<|endoftext|>", "</s>", "é", "日本", "\xa0", "\x1c", "\t", "😀", "ß"]


@pytest.fixture(scope="module")
def byte_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def piece_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    made_up = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 30))) for _ in range(400)]
    return [None, "", " ", "a", "the the the", "x▁y", "ab" * 1500, " " * 999, "aaaa" * 200, *made_up]


def test_byte_tokens_match_the_library(spark, byte_path, texts):
    library = Tokenizer.from_file(byte_path)
    rows = [(k, text, "x", "y") for k, text in enumerate(texts)] + [(None, "a b", "x", "y"), (3, "a", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, token_ids string")
    got = encode_documents(docs, ByteModel(byte_path), decode=True).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in got if r["doc_id"] is not None) == sorted((False, r[0]) for r in rows if r[0] is not None)
    for row in got:
        text = texts[row["doc_id"]] or "" if row["doc_id"] is not None else "a b"
        ids = library.encode(text, add_special_tokens=False).ids
        assert (row["token_ids"], row["decoded"]) == (ids, text)


def test_special_tokens_as_ordinary_text(byte_path):
    library = Tokenizer.from_file(byte_path)
    library.encode_special_tokens = True
    text = "a <|endoftext|>b"
    encoder = ByteEncoder(ByteModel(byte_path))
    assert encoder.encode([text], special=False)[0].tolist() == library.encode(text, add_special_tokens=False).ids
    assert 50256 in encoder.encode([text])[0]


def test_texts_of_latin_letters_are_cut_like_all_others():
    rng = random.Random(9)
    letters = [chr(c) for c in (*range(0x80), *range(0xA0, 0x250), *range(0x2000, 0x2030), 0x20AC)]
    quick = 0
    for _ in range(20_000):
        text = "".join(rng.choice("aé 's9\n") if rng.random() < 0.8 else rng.choice(letters) for _ in range(rng.randrange(12)))
        quick += not byte_tokens._NOT_LATIN.search(text)
        assert byte_tokens._cut(text) == byte_tokens._WORD.findall(text)
    assert quick > 5_000
    for c in letters:
        for text in (f"a{c}1", f" {c} {c}{c}a", f"{c}\n{c}"):
            assert byte_tokens._cut(text) == byte_tokens._WORD.findall(text)


def test_decoding_broken_characters(byte_path):
    library, model = Tokenizer.from_file(byte_path), ByteModel(byte_path)
    ids = library.encode("日本 é😀", add_special_tokens=False).ids
    for begin in range(len(ids)):
        for end in range(begin, len(ids) + 1):
            assert model.decode(ids[begin:end]) == library.decode(ids[begin:end], skip_special_tokens=False)


def test_no_documents(spark, byte_path, piece_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    first, second = ByteModel(byte_path), PieceModel(piece_path)
    assert encode_documents(docs, first).count() == 0
    assert with_link_counts(align_documents(docs, first, second), second.size).count() == 0


def test_shared_ends():
    rng = random.Random(5)
    for _ in range(300):
        ends, others = (np.array(sorted(rng.sample(range(60), rng.randint(0, 40))), dtype=np.int64) for _ in range(2))
        assert ends[shared_ends(ends, others)].tolist() == sorted(set(ends.tolist()) & set(others.tolist()))


def plain_groups(text, first, second, byte_library, piece_library):
    """Groups of one text as lists of ids, found by comparing all ends."""
    whole = f" {text}".encode()
    a = byte_library.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = piece_library.encode(text) if text else []
    if not text or b"".join(second.surface[i] for i in b) != whole:
        return []
    ends = []
    for ids, model in ((a, first), (b, second)):
        at = np.cumsum([len(model.surface[i]) for i in ids]).tolist()
        ends.append(at)
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [tuple([i for i, end in zip(ids, at) if before < end <= cut] for ids, at in zip((a, b), ends)) for before, cut in zip([0, *cuts], cuts)]


@pytest.mark.parametrize("frequent", [3, 40, 1 << 17])
def test_alignment_matches_comparing_all_ends(spark, byte_path, piece_path, texts, frequent):
    first, second = ByteModel(byte_path), PieceModel(piece_path)
    library = Tokenizer.from_file(byte_path)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    groups = [plain_groups(text, first, second, library, pieces) for text in texts]
    links = [Counter((a, b) for one, other in found for a in one for b in other) for found in groups]
    held = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame([(k, text, 7) for k, text in enumerate(texts)], "doc_id long, text string, n long")
    got = {r["doc_id"]: r for r in with_link_counts(align_documents(docs, first, second), second.size, frequent).collect()}
    assert len(got) == len(texts)
    for k, found in enumerate(groups):
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in found)
        sums = [sum(links[k].values()), sum(n for p, n in links[k].items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in links[k].items())]
        sizes = [sum(len(group[side]) for group in found) for side in (0, 1)]
        assert list(got[k])[1:] == [written, *sizes, len(found), *sums]


def test_scores_are_exact():
    rng = np.random.default_rng(2)
    for length, most in ((1, 3), (64, 300), (700, 40_000)):
        a, b = rng.integers(-most, most + 1, (9, length)), rng.integers(-most, most + 1, (17, length))
        primes = primes_for(length, length * most * most)
        assert all(length * (p // 2) ** 2 < 1 << 24 for p in primes)
        assert (ResidueMatrix(a, primes).scores(2, 9, ResidueMatrix(b, primes)) == a[2:] @ b.T).all()


def plain_negatives(rows, is_anchor, many=5):
    ok = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            ok[i] = min(ok.get(i, (label, [math.inf])), (label, [math.floor(256 * x) for x in vector]))
    out = []
    for anchor, (label, vector) in ok.items():
        if is_anchor(anchor):
            scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in ok.items() if i != anchor)
            for top, positive in [(-s, i) for s, i in scores if ok[i][0] == label][:many]:
                window = [(-s, i) for s, i in scores if ok[i][0] != label and 80 * top <= -100 * s <= 100 * top]
                out += [(anchor, positive, rank, i, top, s) for rank, (s, i) in enumerate(window[:many], 1)]
    return sorted(out)


def test_hard_negatives_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        label = rng.randrange(4)
        rows.append((i, rng.choice([label, label, (label + 1) % 4]), [float(np.float32(rng.gauss(k == label, 0.3))) for k in range(6)]))
    rows += [(900 + k, *rows[k][1:]) for k in range(60)]  # ties
    rows += [rows[5], (7, 0, [0.0] * 6), (500, None, [1.0] * 6), (501, 1, None), (502, 1, [1.0, None] * 3), (503, 1, [math.nan] * 6)]
    rows += [(504, 1, [math.inf] * 6), (None, 1, [1.0] * 6), (505, 2, []), (506, 2, [1.5, 2.0]), (510, 9, [1.0] * 6)]
    docs = spark.createDataFrame([(*r, 1.5) for r in rows], "vec_id long, label int, embedding array<float>, score double")
    got = hard_negatives(docs, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert hard_negatives(docs.limit(0), F.col("vec_id") % 10 == 0).count() == 0
