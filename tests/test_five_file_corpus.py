"""The five-file corpus: every result, from a folder of files and through the jobs."""

from __future__ import annotations

import os

import pytest

from lexicount.operators import counts, index
from lexicount.operators.tokenize import tokens
from lexicount.plans import jobs
from lexicount.sources.corpus import read_folder
from lexicount.sources.text_output import read_lines

FILES = {
    "a.txt": "The cat, the hat.\nThe cat's 1234!\n",
    "b.txt": "The dog-cat\nab0cd dog\n",
    "c.txt": "1234\n",
    "d.txt": "... !\n",
    "e.txt": "",
}


@pytest.fixture()
def corpus_folder(tmp_path):
    root = tmp_path / "corpus"
    root.mkdir()
    for name, text in FILES.items():
        (root / name).write_text(text)
    return str(root)


def test_stop_words_threshold_inclusive(spark, corpus_folder):
    rows = counts.stop_words(read_folder(spark, corpus_folder), min_count=3).collect()
    assert sorted((r["word"], r["n"]) for r in rows) == [("cat", 3), ("the", 4)]


def test_indexes(spark, corpus_folder):
    toks = tokens(read_folder(spark, corpus_folder), "index")
    inv = {r["word"]: list(r["docs"]) for r in index.inverted_index(toks, max_count=3).collect()}
    assert inv == {"abcd": ["b.txt"], "cat": ["a.txt", "b.txt"], "dog": ["b.txt"], "hat": ["a.txt"], "s": ["a.txt"]}
    freq = {r["word"]: [(p["doc"], p["tf"]) for p in r["postings"]] for r in index.frequency_index(toks, max_count=3).collect()}
    assert freq == {
        "abcd": [("b.txt", 1)],
        "cat": [("a.txt", 2), ("b.txt", 1)],
        "dog": [("b.txt", 2)],
        "hat": [("a.txt", 1)],
        "s": [("a.txt", 1)],
    }


def test_vocabulary_size_counts_empty_word(spark, corpus_folder):
    toks = tokens(read_folder(spark, corpus_folder), "index")
    got = {r["doc"]: r["n_distinct"] for r in counts.vocabulary_size(toks).collect()}
    assert got == {"a.txt": 5, "b.txt": 4, "c.txt": 1}
    nonempty = {r["doc"]: r["n_distinct"] for r in counts.vocabulary_size(toks, count_empty=False).collect()}
    assert nonempty == {"a.txt": 4, "b.txt": 4}


def test_per_file_threshold_would_lose_counts(spark, corpus_folder):
    # Partial counts per file (the merge input) stay below 3 for 'cat', yet it is a stop word.
    toks = tokens(read_folder(spark, corpus_folder), "stopword")
    partials = toks.where("word != ''").groupBy("doc", "word").count().toDF("batch_id", "word", "n")
    merged = {r["word"]: r["n"] for r in counts.keep_frequent(counts.merge_word_counts(partials), 3).collect()}
    assert merged == {"cat": 3, "the": 4}


def test_folder_jobs_write_expected_lines(spark, corpus_folder, tmp_path):
    out = str(tmp_path / "stop")
    jobs.folder_stop_words_job(spark, corpus_folder, out, min_count=3)
    assert sorted(r["line"] for r in read_lines(spark, out).collect()) == ["cat,3", "the,4"]
    with pytest.raises(Exception):
        jobs.folder_stop_words_job(spark, corpus_folder, out, min_count=3)

    inv_out = str(tmp_path / "inv")
    jobs.folder_inverted_index_job(spark, corpus_folder, inv_out, max_count=3)
    lines = [r["line"] for r in read_lines(spark, inv_out).collect()]
    assert lines == ["abcd\tb.txt", "cat\ta.txt,b.txt", "dog\tb.txt", "hat\ta.txt", "s\ta.txt"]

    freq_out = str(tmp_path / "freq")
    jobs.folder_frequency_index_job(spark, corpus_folder, freq_out, max_count=3)
    lines = [r["line"] for r in read_lines(spark, freq_out).collect()]
    assert lines == ["abcd\tb.txt#1", "cat\ta.txt#2,b.txt#1", "dog\tb.txt#2", "hat\ta.txt#1", "s\ta.txt#1"]

    voc_out = str(tmp_path / "voc")
    jobs.folder_vocabulary_size_job(spark, corpus_folder, voc_out)
    assert [r["line"] for r in read_lines(spark, voc_out).collect()] == ["a.txt\t5", "b.txt\t4", "c.txt\t1"]
    assert len([f for f in os.listdir(voc_out) if f.startswith("part-")]) == 1
