"""Boolean search, misspellings and trending words against plain comparisons of small made-up texts."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest
from lexicount.operators.spelling import by_rare_key, spelling_variants
from lexicount.operators.trends import trending_words

LINES = "line_id long, path string, line_no long, text string"
REQUESTS = "request_id long, all_of array<string>, any_of array<string>, none_of array<string>"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspellings_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    counts = {}
    for length in [3, 4, 5, 6, 7, 12, 17, 18, 19, 20, 21, 22, 23, 24, 40] * 3:
        word = "".join(rng.choices("abc", k=length))
        counts[word] = rng.choice([100, 1000])
        for _ in range(8):
            letters = list(word)
            for _ in range(rng.randrange(1, 4)):
                at = rng.randrange(len(letters))
                letters[at : at + rng.choice([0, 1, 1])] = rng.choice(["", "a", "b", "c"])
            counts.setdefault("".join(letters), rng.choice([1, 5, 6, 50]))
    want = {}
    for word, n in counts.items():
        near = [(edits(word, other), -m, other) for other, m in counts.items() if m >= 20 * n and min(len(word), len(other)) >= 5]
        if near and min(near)[0] <= 2:
            want[word] = min(near)
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: (r["edits"], -r["correction_n"], r["correction"]) for r in got} == want
    assert len(got) == len(want) and {len(word) > 20 for word in want} == {True, False}


def test_long_rare_words_have_few_keys(spark):
    words = spark.createDataFrame([("abcdefghijklmnopq", 1), ("a" * 40, 1)], "word string, n long")
    assert {r["word"]: r["count"] for r in by_rare_key(words).groupBy("word").count().collect()} == {"abcdefghijklmnopq": 3, "a" * 40: 3}


def test_trending_words_compare_with_the_week_before(spark):
    start = dt.datetime(2026, 2, 1, tzinfo=dt.UTC)
    texts = {0: "sea sea wind", 3: "sea wind", 7: "wind wind wind sun", 12: "sun sea", 30: "new"}
    rows = [(day, text, start + dt.timedelta(days=day, hours=23)) for day, text in texts.items()] + [(99, "lost", None)]
    lines = spark.createDataFrame(rows + rows[:3], "line_id long, text string, loaded_at timestamp")
    got = [((r["day"] - start.date()).days, r["rank"], r["word"], r["n"], r["score"]) for r in trending_words(lines).collect()]

    def score(n, total, before, total_before):
        expected = total * (before + 1) / (total_before + 1)
        return pytest.approx((n - expected) / expected**0.5, abs=1e-6)

    assert sorted(got) == [(7, 1, "wind", 3, score(3, 4, 2, 5)), (7, 2, "sun", 1, score(1, 4, 0, 5)), (12, 1, "sea", 1, score(1, 2, 0, 4)), (12, 2, "sun", 1, score(1, 2, 1, 4))]
