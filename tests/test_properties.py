"""Laws that hold whatever the data: partitioning, profiles, threshold boundaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexicount.operators import counts, index
from lexicount.operators.tokenize import tokens
from lexicount.sources.corpus import load_corpus


def corpus(spark, data_dir):
    return load_corpus(spark, f"{data_dir}/sf0.001/text_lines.parquet")


def as_set(df):
    return {repr(tuple(r)) for r in df.collect()}


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    c = corpus(spark, data_dir)
    a = counts.word_counts(tokens(c, "stopword"))
    b = counts.word_counts(tokens(c.repartition(13), "stopword"))
    assert as_set(a) == as_set(b)


def test_lines_or_whole_documents_give_the_same_tokens(spark, data_dir):
    c = corpus(spark, data_dir)
    whole = c.groupBy("doc").agg(F.concat_ws("\n", F.collect_list("text")).alias("text"))
    a = counts.term_frequencies(tokens(c))
    b = counts.term_frequencies(tokens(whole))
    assert as_set(a) == as_set(b)


def test_inverted_index_is_frequency_index_without_counts(spark, data_dir):
    toks = tokens(corpus(spark, data_dir))
    inv = {r["word"]: list(r["docs"]) for r in index.inverted_index(toks, 50).collect()}
    freq = {r["word"]: [p["doc"] for p in r["postings"]] for r in index.frequency_index(toks, 50).collect()}
    assert inv == freq


def test_tf_sums_to_word_counts_and_cutoff_is_inclusive(spark, data_dir):
    toks = tokens(corpus(spark, data_dir))
    totals = {r["word"]: r["n"] for r in counts.word_counts(counts.drop_empty_words(toks)).collect()}
    boundary = sorted(totals.values())[len(totals) // 2]
    freq = index.frequency_index(toks, boundary).collect()
    assert {r["word"] for r in freq} == {w for w, n in totals.items() if n <= boundary}
    for r in freq:
        assert sum(p["tf"] for p in r["postings"]) == totals[r["word"]]
        docs = [p["doc"].encode() for p in r["postings"]]
        assert docs == sorted(docs)
    frequent = {r["word"] for r in counts.keep_frequent(counts.word_counts(counts.drop_empty_words(toks)), boundary).collect()}
    assert any(totals[w] == boundary for w in frequent)


def test_document_sets_cover_every_word(spark, data_dir):
    toks = tokens(corpus(spark, data_dir))
    sets = {r["word"]: list(r["docs"]) for r in index.document_sets(toks).collect()}
    df = {r["word"]: (r["n_docs"], r["n"]) for r in counts.document_frequencies(counts.term_frequencies(toks)).collect()}
    assert sets.keys() == df.keys()
    for word, docs in sets.items():
        assert len(docs) == df[word][0] <= df[word][1]


def test_approx_vocabulary_size_within_bounds(spark, data_dir):
    toks = tokens(corpus(spark, data_dir))
    exact = {r["doc"]: r["n_distinct"] for r in counts.vocabulary_size(toks).collect()}
    approx = {r["doc"]: r["n_distinct"] for r in counts.approx_vocabulary_size(toks).collect()}
    assert approx.keys() == exact.keys()
    for doc, n in exact.items():
        assert approx[doc] >= 1
        assert abs(approx[doc] - n) <= max(0.1 * n, 2)


def test_approx_stop_words_counts_words_that_repeat_within_long_lines(spark):
    # Made-up lines: 20 long ones hold all occurrences of a word.
    lines = spark.range(20).select(F.col("id").alias("line_id"), F.repeat(F.lit("alpha "), 10_000).alias("text"))
    got = {r["word"]: r["n"] for r in counts.approx_stop_words(lines, 100_000).collect()}
    assert got == {"alpha": 200_000}


def test_approx_stop_words_count_exactly_at_small_thresholds(spark, data_dir):
    c = corpus(spark, data_dir)
    approx = as_set(counts.approx_stop_words(c, 300))
    assert approx == as_set(counts.stop_words(c, 300))
