"""Path-to-path jobs over a text_lines table: rows, file layout, order, compression, existing outputs."""

from __future__ import annotations

import os

import pytest

from lexicount.operators import counts
from lexicount.plans import jobs
from lexicount.sources.corpus import load_corpus
from lexicount.sources.text_output import read_shard_lines

MIN_COUNT = 300


def part_files(path):
    return sorted(f for f in os.listdir(path) if f.startswith("part-"))


def shard_keys(spark, path, separator):
    by_shard = {}
    for r in read_shard_lines(spark, path).collect():
        by_shard.setdefault(r["shard"], []).append((r["line_no"], r["line"]))
    return {s: [line.split(separator)[0] for _, line in sorted(v)] for s, v in by_shard.items()}, by_shard


@pytest.fixture(scope="module")
def table(data_dir):
    return f"{data_dir}/sf0.001/text_lines.parquet"


@pytest.mark.parametrize(
    "job,max_files,codec",
    [
        (jobs.stop_words_job, 10, None),
        (jobs.stop_words_sharded_job, 50, None),
        (jobs.stop_words_combined_job, 1, "snappy"),
        (jobs.stop_words_compressed_job, 1, "snappy"),
    ],
)
def test_stop_word_jobs(spark, table, tmp_path, job, max_files, codec):
    out = str(tmp_path / "out")
    job(spark, table, out, min_count=MIN_COUNT)
    files = part_files(out)
    assert 1 <= len(files) <= max_files
    if codec:
        assert all(f.endswith(".snappy") for f in files)
    keys, by_shard = shard_keys(spark, out, ",")
    for ks in keys.values():
        assert [k.encode() for k in ks] == sorted(k.encode() for k in ks)
    all_keys = [k for ks in keys.values() for k in ks]
    assert len(all_keys) == len(set(all_keys))
    lines = {line for v in by_shard.values() for _, line in v}
    want = counts.stop_words(load_corpus(spark, table), MIN_COUNT).collect()
    assert lines == {f"{r['word']},{r['n']}" for r in want}
    assert want
    with pytest.raises(Exception):
        job(spark, table, out, min_count=MIN_COUNT)


@pytest.mark.parametrize(
    "job,separator",
    [(jobs.inverted_index_job, "\t"), (jobs.frequency_index_job, "\t"), (jobs.vocabulary_size_job, "\t")],
)
def test_single_file_jobs_sorted_by_key(spark, table, tmp_path, job, separator):
    out = str(tmp_path / "out")
    job(spark, table, out)
    assert len(part_files(out)) == 1
    keys, _ = shard_keys(spark, out, separator)
    (only,) = keys.values()
    assert [k.encode() for k in only] == sorted(k.encode() for k in only)
    assert len(only) == len(set(only))


def test_merged_stop_words_job(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    jobs.merged_stop_words_job(spark, f"{data_dir}/sf0.001/count_batches.parquet", out, min_count=50)
    keys, by_shard = shard_keys(spark, out, ",")
    merged = counts.merge_word_counts(spark.read.parquet(f"{data_dir}/sf0.001/count_batches.parquet"))
    want = {f"{r['word']},{r['n']}" for r in counts.keep_frequent(merged, 50).collect()}
    assert {line for v in by_shard.values() for _, line in v} == want
    assert len(part_files(out)) == 1 and want


def test_merge_shards_job_writes_one_file_per_run(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    ranked = jobs.merge_shards_job(spark, f"{data_dir}/sf0.001/result_shards.parquet", out)
    runs = {r["run_id"] for r in ranked.select("run_id").distinct().collect()}
    folders = [d for d in os.listdir(out) if d.startswith("run_id=")]
    assert {int(d.split("=")[1]) for d in folders} == runs
    ranked_lines = {}
    for r in ranked.collect():
        ranked_lines.setdefault(r["run_id"], []).append((r["position"], r["line"]))
    for d in folders:
        assert len(part_files(os.path.join(out, d))) == 1
        written = [r["line"] for r in read_shard_lines(spark, os.path.join(out, d)).orderBy("line_no").collect()]
        assert written == [line for _, line in sorted(ranked_lines[int(d.split("=")[1])])]
