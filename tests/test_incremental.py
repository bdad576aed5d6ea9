"""Daily and per-batch upserts, and streaming counts with a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from pathlib import Path

from lexicount.operators import counts, index
from lexicount.operators.tokenize import tokens
from lexicount.sources.corpus import TEXT_LINES_SCHEMA, corpus_lines, load_corpus
from lexicount.streaming import running

UTC = dt.timezone.utc


def day(d, hour=12):
    return dt.datetime(2026, 2, d, hour, tzinfo=UTC)


# Made-up corpus lines over three days; line 2 is loaded twice, and 'cat' passes
# a cutoff of 2 on the second day.
LINES = [
    (1, "x/a.txt", 1, "The cat, the hat.", day(1)),
    (2, "y/a.txt", 1, "cat 1234", day(1, 23)),
    (2, "y/a.txt", 1, "cat 1234", day(1, 23)),
    (3, "b.txt", 1, "dog cat", day(2)),
    (4, "b.txt", 2, None, day(2)),
    (5, "c.txt", 1, "zebra dog ab0cd", day(3)),
]


def write_lines(spark, path, rows):
    spark.createDataFrame(rows, TEXT_LINES_SCHEMA).write.parquet(path)
    return path


def data_files(folder):
    """The parquet files under a folder with their times of writing."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def index_rows(df):
    return sorted((r["word"], [(p["doc"], p["tf"]) for p in r["postings"]]) for r in df.collect())


def test_streaming_word_counts_survive_a_restart(spark, tmp_path):
    source = tmp_path / "source"
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    files = []
    for i, (d, rows) in enumerate(
        [(1, LINES[:2]), (1, LINES[2:3]), (2, LINES[3:5]), (3, LINES[5:])]
    ):
        part = str(source / f"part{i}")
        spark.createDataFrame(rows, TEXT_LINES_SCHEMA).coalesce(1).write.parquet(part)
        files.append(next(os.path.join(part, f) for f in os.listdir(part) if f.endswith(".parquet")))
    checkpoint = str(tmp_path / "checkpoint")
    path = str(tmp_path / "result")

    def run_once():
        stream = running.text_lines_stream(spark, str(incoming), max_files_per_trigger=1)
        query = running.store_totals(running.running_word_counts(stream), path, checkpoint)
        query.processAllAvailable()
        query.stop()

    for i, f in enumerate(files[:2]):
        shutil.copyfile(f, incoming / f"{i}.parquet")
    run_once()
    for i, f in enumerate(files[2:], start=2):
        shutil.copyfile(f, incoming / f"{i}.parquet")
    run_once()
    got = {r["word"]: r["n"] for r in running.stored_totals(spark, path).collect()}
    all_lines = spark.createDataFrame(LINES, TEXT_LINES_SCHEMA)
    want = {r["word"]: r["n"] for r in counts.word_counts(counts.drop_empty_words(tokens(corpus_lines(all_lines)))).collect()}
    assert got == want
    assert got["cat"] == 3
    # Without the last micro-batch's commit, Spark runs that batch again.
    last = max((p for p in Path(checkpoint, "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink()
    run_once()
    assert {r["word"]: r["n"] for r in running.stored_totals(spark, path).collect()} == want


def test_new_checkpoint_on_an_existing_table_loses_nothing(spark, tmp_path):
    folder = str(tmp_path / "lines")
    for i, rows in enumerate([LINES[:3], LINES[3:]]):
        spark.createDataFrame(rows, TEXT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        result = running.running_word_counts(running.text_lines_stream(spark, folder, max_files_per_trigger=10))
        query = running.store_totals(result, str(tmp_path / "result"), str(tmp_path / f"checkpoint{i}"))
        query.processAllAvailable()
        query.stop()
    got = {r["word"]: r["n"] for r in running.stored_totals(spark, str(tmp_path / "result")).collect()}
    assert got == {r["word"]: r["n"] for r in counts.drop_empty_words(counts.word_counts(tokens(load_corpus(spark, folder)))).collect()}


def test_running_vocabulary_size_matches_batch(spark, tmp_path):
    folder = str(tmp_path / "lines")
    spark.createDataFrame(LINES, TEXT_LINES_SCHEMA).repartition(3).write.parquet(folder)
    stream = running.text_lines_stream(spark, folder, max_files_per_trigger=1)
    query = (
        running.running_vocabulary_size(stream)
        .writeStream.outputMode("complete")
        .format("memory")
        .queryName("vocabulary_running")
        .option("checkpointLocation", str(tmp_path / "ck"))
        .start()
    )
    query.processAllAvailable()
    query.stop()
    got = {r["doc"]: r["n_distinct"] for r in spark.table("vocabulary_running").collect()}
    batch = counts.vocabulary_size(tokens(load_corpus(spark, folder)))
    assert got == {r["doc"]: r["n_distinct"] for r in batch.collect()}


def test_streamed_stop_words_and_batch_totals(spark, tmp_path):
    # Made-up lines and batches: 'the' reaches 3 only with the second file; batch 1 arrives twice.
    lines, batches = str(tmp_path / "lines"), str(tmp_path / "batches")
    kind = "batch_id long, word string, n long, counted_at timestamp"
    for i, text in enumerate(["the the owl", "the0the owl"]):
        spark.createDataFrame([(i, "a.txt", i, text, day(1 + i))], TEXT_LINES_SCHEMA).write.mode("append").parquet(lines)
        rows = [(1, "the", 5, day(1)), (1, "", 7, day(1)), (2 + i, "owl", 2, day(2))]
        spark.createDataFrame(rows, kind).write.mode("append").parquet(batches)
        delivered = spark.readStream.schema(kind).parquet(batches)
        for name, totals in (
            ("stop_words", running.running_stop_words(running.text_lines_stream(spark, lines), 3)),
            ("totals", running.running_batch_totals(delivered)),
        ):
            query = running.store_totals(totals, str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"))
            query.processAllAvailable()
            query.stop()
    assert {tuple(r) for r in running.stored_totals(spark, str(tmp_path / "stop_words")).collect()} == {("the", 4)}
    assert {tuple(r) for r in running.stored_totals(spark, str(tmp_path / "totals")).collect()} == {("the", 5), ("owl", 4)}


def test_streams_keep_their_state_on_disk(spark, scratch):
    row = (1, "x.txt", 1, "one two", day(1))
    spark.createDataFrame([row], TEXT_LINES_SCHEMA).write.parquet(f"{scratch}/lines")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    totals = running.running_vocabulary_size(running.text_lines_stream(spark, f"{scratch}/lines"))
    query = running.store_totals(totals, f"{scratch}/totals", f"{scratch}/checkpoint")
    query.processAllAvailable()
    query.stop()
    assert "rocksdb" in query.recentProgress[0].json
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
    assert [tuple(r) for r in running.stored_totals(spark, f"{scratch}/totals", "doc", "n_distinct").collect()] == [("x.txt", 2)]
