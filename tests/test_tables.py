"""Queries over the test tables compared with their DuckDB reference statements."""

from __future__ import annotations

import duckdb
import pytest

from lexicount.plans import tables

COMPARED = [
    "corpus_lines",
    "index_tokens",
    "stopword_tokens",
    "split_index_tokens",
    "split_stopword_tokens",
    "strip_non_letters",
    "word_counts",
    "word_counts_stopword_profile",
    "tokenizer_profile_diff",
    "term_frequencies",
    "document_sets",
    "document_frequencies",
    "merge_word_counts",
    "merged_stop_words",
    "vocabulary_size",
    "vocabulary_size_nonempty",
    "document_token_counts",
    "corpus_statistics",
    "stop_words",
    "inverted_index",
    "frequency_index",
    "format_postings",
    "format_frequency_postings",
    "sorted_word_counts",
    "write_comma_text",
    "write_tab_text",
    "write_compressed",
    "read_stop_words",
    "read_vocabulary_size",
    "read_inverted_index",
    "read_frequency_index",
    "merge_shards",
    "rejected_shard_lines",
    "document_keywords",
    "search_documents",
    "remove_stop_words",
    "ngram_counts",
    "boolean_search",
    "spelling_variants",
    "trending_words",
]


def normalize(value):
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in ("text_lines", "count_batches", "result_shards", "search_requests", "documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], sorted(repr(tuple(normalize(v) for v in r)) for r in cur.fetchall())


def test_stop_words_with_lower_threshold(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    got = {r["word"]: r["n"] for r in tables.stop_words(spark, tables_dir, min_count=300).collect()}
    counts = {r["word"]: r["n"] for r in tables.word_counts_stopword_profile(spark, tables_dir).collect()}
    assert got == {w: n for w, n in counts.items() if n >= 300}
    assert got
