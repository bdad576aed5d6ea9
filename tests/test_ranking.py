"""Keywords, search and stop-word removal on small tables with results worked out by hand."""

from __future__ import annotations

import math
import re

from lexicount.operators import cleaning, ranking


def test_keywords_leave_out_frequent_words_and_break_ties_by_word(spark):
    corpus = spark.createDataFrame(
        [("a", "Cat dog dog the the"), ("b", "the dog"), ("c", None), ("d", "12 the")], "doc string, text string"
    )
    rows = ranking.document_keywords(corpus, k=1, max_count=3).collect()
    # ln(4/1) for cat equals 2 * ln(4/2) for dog, so the smaller word wins.
    assert sorted(map(tuple, rows)) == [("a", 1, "cat", 1, round(math.log(4), 6)), ("b", 1, "dog", 1, round(math.log(2), 6))]


def test_search_counts_all_documents_and_ignores_repeats_in_requests(spark):
    documents = spark.createDataFrame([(1, "red fox"), (2, "red red hen"), (3, None), (4, "Fox red")], "doc_id long, text string")
    requests = spark.createDataFrame([(7, "FOX fox?"), (8, "owl"), (9, None)], "item_id long, text string")
    found = ranking.search(documents, requests, k=5, max_count=3).collect()
    score = math.log(1 + 2.5 / 2.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / (7 / 4)))
    assert sorted(map(tuple, found)) == [(7, 1, 1, round(score, 6)), (7, 2, 4, round(score, 6))]
    assert ranking.search(documents.limit(0), requests).count() == 0


def test_search_counts_requested_words_only(spark):
    # Made-up rows: one id comes twice and one is missing.
    documents = spark.createDataFrame([(1, "red fox"), (1, "red hen"), (None, "fox")], "doc_id long, text string")
    found = ranking.search(documents, spark.createDataFrame([(7, "fox owl")], "item_id long, text string"))
    score = 2 * math.log(1 + 1.5 / 2.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / (5 / 3)))
    assert list(map(tuple, found.collect())) == [(7, 1, 1, round(score, 6))]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[word#\d+, doc#\d+L\], functions=\[partial_count\(1\).*\n.*BroadcastHashJoin .*LeftSemi", plan)


def test_lines_keep_their_rare_words_in_order(spark):
    corpus = spark.createDataFrame([(1, "a", "the hen The red hen"), (2, "a", "the"), (3, "b", None)], "line_id long, doc string, text string")
    rows = sorted(map(tuple, cleaning.remove_stop_words(corpus, min_count=3).collect()))
    assert rows == [(1, "a", ["hen", "red", "hen"]), (2, "a", []), (3, "b", [])]
