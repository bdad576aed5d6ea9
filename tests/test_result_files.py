"""Writers, shard layouts and parsing of earlier output shards."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lexicount.sources import result_files
from lexicount.sources.text_output import comma_line, in_one_piece, read_lines, read_shard_lines, with_position, write_lines

SHARD_SCHEMA = "run_id bigint, kind string, shard int, line_no int, line string"


def shard_rows(spark, rows):
    return spark.createDataFrame(rows, SHARD_SCHEMA)


def test_parse_stop_words(spark):
    # Made-up shard lines, dirty on purpose: CR endings, blanks, copies, bad separators.
    df = shard_rows(
        spark,
        [
            (1, "stop_words", 0, 1, "the,120\r"),
            (1, "stop_words", 0, 1, "the,120\r"),
            (1, "stop_words", 0, 2, "   "),
            (1, "stop_words", 0, 3, "and 40"),
            (1, "stop_words", 1, 1, "of,12x"),
            (1, "stop_words", 1, 2, "a,b,3"),
            (2, "stop_words", 0, 1, "the,7"),
        ],
    )
    good, bad = result_files.parse_stop_words(df)
    assert sorted(tuple(r) for r in good.collect()) == [(1, "the", 120), (2, "the", 7)]
    assert sorted((r["shard"], r["line_no"]) for r in bad.collect()) == [(0, 3), (1, 1), (1, 2)]


def test_parse_vocabulary_size_uses_last_tab(spark):
    # Made-up shard lines.
    df = shard_rows(
        spark,
        [
            (1, "vocabulary_size", 0, 1, "odd\tname.txt\t12"),
            (1, "vocabulary_size", 0, 2, "\t5"),
            (1, "vocabulary_size", 0, 3, "a b.txt 7"),
        ],
    )
    good, bad = result_files.parse_vocabulary_size(df)
    assert [tuple(r) for r in good.collect()] == [(1, "odd\tname.txt", 12)]
    assert bad.count() == 2


def test_parse_inverted_index_splits_every_comma(spark):
    # Made-up shard lines.
    df = shard_rows(
        spark,
        [
            (1, "inverted_index", 0, 1, "cat\ta,b.txt,c.txt"),
            (1, "inverted_index", 0, 2, "dog\t"),
            (1, "inverted_index", 0, 3, "\tx.txt"),
        ],
    )
    good, bad = result_files.parse_inverted_index(df)
    assert [(r["word"], list(r["docs"])) for r in good.collect()] == [("cat", ["a", "b.txt", "c.txt"])]
    assert bad.count() == 2


def test_parse_frequency_index_keeps_names_with_separators(spark):
    # Made-up shard lines.
    df = shard_rows(
        spark,
        [
            (1, "frequency_index", 0, 1, "cat\tdraft #2 v1,x.txt#3,b.txt#1"),
            (1, "frequency_index", 0, 2, "dog\ta.txt#x"),
            (1, "frequency_index", 0, 3, "eel\t#4"),
            (1, "frequency_index", 0, 4, "fox a.txt#1"),
        ],
    )
    good, bad = result_files.parse_frequency_index(df)
    rows = [(r["word"], [(p["doc"], p["tf"]) for p in r["postings"]]) for r in good.collect()]
    assert rows == [("cat", [("draft #2 v1,x.txt", 3), ("b.txt", 1)])]
    assert sorted(r["line_no"] for r in bad.collect()) == [2, 3, 4]


def test_merge_shards_orders_by_key_then_line(spark):
    # Made-up shard lines.
    df = shard_rows(
        spark,
        [
            (1, "stop_words", 0, 1, "to,5"),
            (1, "stop_words", 1, 1, "a,9\r"),
            (1, "stop_words", 1, 2, ""),
            (1, "stop_words", 1, 3, "broken line"),
            (2, "inverted_index", 0, 1, "z\ta"),
        ],
    )
    rows = sorted(tuple(r) for r in result_files.merge_shards(df).collect())
    assert rows == [
        (1, "stop_words", 1, "a,9"),
        (1, "stop_words", 2, "broken line"),
        (1, "stop_words", 3, "to,5"),
        (2, "inverted_index", 1, "z\ta"),
    ]


def test_sharded_write_laws(spark, tmp_path):
    words = spark.range(0, 500).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("word"), F.col("id").alias("n"))
    out = str(tmp_path / "sharded")
    write_lines(words, out, comma_line(F.col("word"), F.col("n")), "word", shards=7)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert 1 <= len(files) <= 7
    lines = read_shard_lines(spark, out).collect()
    assert sorted(r["line"].split(",")[0] for r in lines) == sorted(f"w{i}" for i in range(500))
    by_shard = {}
    for r in lines:
        by_shard.setdefault(r["shard"], []).append((r["line_no"], r["line"].split(",")[0]))
    for entries in by_shard.values():
        entries.sort()
        keys = [k.encode() for _, k in entries]
        assert keys == sorted(keys)
        assert [p for p, _ in entries] == list(range(1, len(entries) + 1))
    with pytest.raises(Exception):
        write_lines(words, out, comma_line(F.col("word"), F.col("n")), "word", shards=7)


def test_compressed_round_trip(spark, tmp_path):
    words = spark.createDataFrame([("b", 2), ("a", 1)], "word string, n bigint")
    out = str(tmp_path / "snappy")
    write_lines(words, out, comma_line(F.col("word"), F.col("n")), "word", codec="snappy")
    assert any(f.endswith(".snappy") for f in os.listdir(out))
    assert [r["line"] for r in read_lines(spark, out).collect()] == ["a,1", "b,2"]


def test_with_position_is_gap_free_byte_order(spark):
    words = spark.createDataFrame([(w,) for w in ["b", "a", "Z", "é", "aa", "10", "2"]], "word string").repartition(3)
    rows = with_position(words, ["word"]).collect()
    ordered = [r["word"] for r in sorted(rows, key=lambda r: r["position"])]
    assert ordered == sorted(["b", "a", "Z", "é", "aa", "10", "2"], key=lambda w: w.encode())
    assert sorted(r["position"] for r in rows) == list(range(1, 8))


def test_merge_output_folder(spark, tmp_path):
    from lexicount.plans.jobs import merge_output_folder

    words = spark.range(0, 300).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("word"), F.col("id").alias("n"))
    sharded = str(tmp_path / "sharded")
    write_lines(words, sharded, comma_line(F.col("word"), F.col("n")), "word", shards=5, codec="snappy")
    merged = str(tmp_path / "merged")
    merge_output_folder(spark, sharded, merged)
    assert len([f for f in os.listdir(merged) if f.startswith("part-")]) == 1
    lines = [r["line"] for r in read_shard_lines(spark, merged).orderBy("line_no").collect()]
    assert lines == sorted((f"w{i},{i}" for i in range(300)), key=lambda s: s.split(",")[0].encode())


def test_one_sorted_file_is_not_sorted_in_one_task(spark):
    keys = spark.range(0, 5000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("key"))
    piece = in_one_piece(keys, "key")
    assert piece.rdd.getNumPartitions() == 1
    assert "Sort" not in piece._jdf.queryExecution().executedPlan().toString()
    found = [row["key"] for row in piece.collect()]
    assert len(found) == 5000 and found == sorted(found)
