"""Rows and files that are late, old, oddly named or large must not go missing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lexicount.functions.tokens import count_empty_tokens
from lexicount.operators import index
from lexicount.sources.corpus import read_text_lines
from lexicount.sources.result_files import parse_frequency_index
from lexicount.sources.text_output import tab_line, write_lines
from lexicount.streaming import running


def streamed(result, name):
    query = result.writeStream.format("memory").queryName(name).outputMode("complete").trigger(availableNow=True).start()
    query.awaitTermination()
    return {tuple(r) for r in result.sparkSession.table(name).collect()}


def test_rows_ten_days_late_are_counted(spark, scratch):
    schema = "line_id long, path string, line_no long, text string, loaded_at timestamp"
    for name, line, day in (("1", 1, 20), ("2", 2, 10), ("3", 2, 10)):
        rows = [(line, "a.txt", line, "word", dt.datetime(2026, 2, day))]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    assert streamed(running.running_word_counts(running.text_lines_stream(spark, f"{scratch}/in")), "late") == {("word", 2)}


def test_old_files_in_a_watched_folder_are_read(spark, tmp_path):
    for name, age in (("new.txt", 0), ("old.txt", 30 * 86400)):
        (tmp_path / name).write_text("word\n")
        when = dt.datetime.now().timestamp() - age
        os.utime(tmp_path / name, (when, when))
    assert streamed(running.running_folder_stop_words(spark, str(tmp_path), 1), "old") == {("word", 2)}


def test_paths_in_any_valid_form_give_the_same_lines(spark, tmp_path):
    folder = tmp_path / "my corpus"
    (folder / "_hidden").mkdir(parents=True)
    (folder / "a.txt").write_text("one\ntwo\n")
    (folder / "_skip.txt").write_text("no\n")
    (tmp_path / "link").symlink_to(folder)
    forms = [folder, f"{folder}/", f"{tmp_path}//my corpus", f"{folder}/_hidden/..", f"{tmp_path}/my*", f"file://{folder}", tmp_path / "link"]
    for form in forms:
        assert sorted(r["text"] for r in read_text_lines(spark, str(form)).collect()) == ["one", "two"], form


def test_a_count_of_twenty_digits_is_rejected_and_ends_its_posting(spark):
    lines = [(1, "frequency_index", 0, 1, "w\ta#12345678901234567890,b#2"), (1, "frequency_index", 0, 2, "v\ta#1,b,c#2")]
    rows, rejected = parse_frequency_index(spark.createDataFrame(lines, "run_id long, kind string, shard int, line_no int, line string"))
    assert [r["line_no"] for r in rejected.collect()] == [1]
    assert [[p["doc"] for p in r["postings"]] for r in rows.collect()] == [["a", "b,c"]]


def test_one_file_is_sorted_after_its_rows_have_met(spark, scratch):
    rows = spark.range(1000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), F.lit(1).alias("n")).repartition(7)
    write_lines(rows, f"{scratch}/out", tab_line(F.col("k"), F.col("n")), "k")
    files = [f for f in os.listdir(f"{scratch}/out") if f.startswith("part-")]
    lines = open(f"{scratch}/out/{files[0]}").read().splitlines()
    assert len(files) == 1 and len(lines) == 1000 and lines == sorted(lines)


def test_a_frequent_word_is_spread_before_its_rows_are_dropped(spark):
    tokens = spark.range(4000).select(F.concat(F.lit("d"), "id").alias("doc"), F.lit("the").alias("word"))
    tokens = tokens.union(spark.createDataFrame([("d1", "rare")], "doc string, word string"))
    assert [(r["word"], len(r["postings"])) for r in index.frequency_index(tokens, 100).collect()] == [("rare", 1)]
    parts = tokens.select(F.pmod(F.xxhash64("doc"), F.lit(index.SPREAD))).distinct().count()
    assert parts == index.SPREAD


def test_null_lines_have_no_empty_tokens_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = spark.createDataFrame([(None,), ("12 a",)], "text string")
        assert rows.agg(F.sum(count_empty_tokens(F.col("text")))).first()[0] == 1
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
