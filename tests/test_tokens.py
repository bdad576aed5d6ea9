"""Token cases for both tokenizer profiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexicount.functions.tokens import (
    count_empty_tokens,
    count_tokens,
    render_frequency_postings,
    render_postings,
    split_tokens,
    strip_non_letters,
    token_pattern,
)

CASES = [
    ("Don't stop-me", ["don", "t", "stop", "me"], ["don", "t", "stop", "me"]),
    ("ab0cd ab9cd ab5cd", ["abcd", "abcd", "abcd"], ["ab", "cd", "ab", "cd", "abcd"]),
    ("1984", [""], ["", ""]),
    ("1234", [""], [""]),
    ("a/b a_b <i>x</i>", ["ab", "ab", "ixi"], ["ab", "ab", "ixi"]),
    ("Café Straße", ["caf", "strae"], ["caf", "strae"]),
    ("it’s a—b a\xa0b", ["its", "ab", "ab"], ["its", "ab", "ab"]),
    ("İx \N{KELVIN SIGN}y", ["ix", "ky"], ["ix", "ky"]),
    ("... -- !", [], []),
    ("tab\there\r\nform\ffeed", ["tab", "here", "form", "feed"], ["tab", "here", "form", "feed"]),
    ('say "hi" & (go) [now]; ok? yes: *no*', ["say", "hi", "go", "now", "ok", "yes", "no"], ["say", "hi", "go", "now", "ok", "yes", "no"]),
    ("", [], []),
    (None, [], []),
]


def words_of(spark, text, profile):
    df = spark.createDataFrame([(text,)], "text string")
    row = df.select(F.transform(split_tokens(F.col("text"), profile), strip_non_letters).alias("w")).collect()[0]
    return list(row["w"])


@pytest.mark.parametrize("text,index_words,stopword_words", CASES)
def test_profiles(spark, text, index_words, stopword_words):
    assert words_of(spark, text, "index") == index_words
    assert words_of(spark, text, "stopword") == stopword_words


def test_raw_tokens_keep_non_letters(spark):
    df = spark.createDataFrame([("ab0cd a/b <i>x</i> café 1984",)], "text string")
    row = df.select(split_tokens(F.col("text"), "index").alias("i"), split_tokens(F.col("text"), "stopword").alias("s")).collect()[0]
    assert list(row["i"]) == ["ab0cd", "a/b", "<i>x</i>", "café", "1984"]
    assert list(row["s"]) == ["ab", "cd", "a/b", "<i>x</i>", "café", "1", "84"]


def test_dotted_capital_i_lowercases_fully(spark):
    df = spark.createDataFrame([("İx",)], "text string")
    assert list(df.select(split_tokens(F.col("text"))).collect()[0][0]) == ["i̇x"]


def test_token_counts(spark):
    df = spark.createDataFrame([("The 1234 cat's !",), (None,), ("",)], "text string")
    rows = df.select(count_tokens(F.col("text")).alias("t"), count_empty_tokens(F.col("text")).alias("e")).collect()
    assert [(r["t"], r["e"]) for r in rows] == [(4, 1), (0, 0), (0, 0)]


def test_rendering(spark):
    df = spark.createDataFrame(
        [(["a,b.txt", "c.txt"], [("a#1.txt", 3), ("b.txt", 1)])],
        "docs array<string>, postings array<struct<doc:string,tf:bigint>>",
    )
    row = df.select(render_postings(F.col("docs")), render_frequency_postings(F.col("postings"))).collect()[0]
    assert row[0] == "a,b.txt,c.txt"
    assert row[1] == "a#1.txt#3,b.txt#1"


def test_unknown_profile():
    with pytest.raises(ValueError):
        token_pattern("nope")


@pytest.mark.parametrize("text,index_words,stopword_words", CASES)
def test_nonempty_words_are_tokens_without_empty_words(spark, text, index_words, stopword_words):
    from lexicount.functions.tokens import nonempty_words

    df = spark.createDataFrame([(text,)], "text string")
    row = df.select(nonempty_words(F.col("text"), "index").alias("i"), nonempty_words(F.col("text"), "stopword").alias("s")).collect()[0]
    assert list(row["i"]) == [w for w in index_words if w]
    assert list(row["s"]) == [w for w in stopword_words if w]


def test_words_equal_tokens_without_empty_words_on_a_table(spark, data_dir):
    from collections import Counter

    from lexicount.operators.counts import drop_empty_words
    from lexicount.operators.tokenize import tokens, words
    from lexicount.sources.corpus import load_corpus

    corpus = load_corpus(spark, f"{data_dir}/sf0.001/text_lines.parquet")
    for profile in ("index", "stopword"):
        a = Counter(tuple(r) for r in words(corpus, profile).collect())
        b = Counter(tuple(r) for r in drop_empty_words(tokens(corpus, profile)).collect())
        assert a == b
