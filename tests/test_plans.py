"""Plan checks: one scan per query, no Python evaluation, only the needed columns read."""

from __future__ import annotations

import contextlib
import io

import pytest

from lexicount.operators import counts, index
from lexicount.operators.tokenize import tokens
from lexicount.sources.corpus import load_corpus


def final_plan(df) -> str:
    """The executed (adaptive, final) physical plan of ``df`` after running it."""
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue().split("== Initial Plan ==")[0]


QUERIES = {
    "stop_words": lambda c, cw: counts.stop_words(cw, 100),
    "word_counts": lambda c, cw: counts.word_counts(tokens(cw)),
    "inverted_index": lambda c, cw: index.inverted_index(tokens(c)),
    "frequency_index": lambda c, cw: index.frequency_index(tokens(c)),
    "vocabulary_size": lambda c, cw: counts.vocabulary_size(tokens(c)),
    "document_token_counts": lambda c, cw: counts.document_token_counts(c),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_one_scan_and_no_python(spark, data_dir, name):
    path = f"{data_dir}/sf0.001/text_lines.parquet"
    plan = final_plan(QUERIES[name](load_corpus(spark, path), load_corpus(spark, path, with_doc=False)))
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan
    assert "loaded_at" not in plan and "line_no" not in plan


def test_word_counts_do_not_read_paths(spark, data_dir):
    corpus = load_corpus(spark, f"{data_dir}/sf0.001/text_lines.parquet", with_doc=False)
    plan = final_plan(counts.stop_words(corpus, 100))
    assert "ReadSchema: struct<line_id:bigint,text:string>" in plan


def test_frequency_index_reuses_the_term_frequency_shuffle(spark, data_dir):
    corpus = load_corpus(spark, f"{data_dir}/sf0.001/text_lines.parquet")
    assert "ReusedExchange" in final_plan(index.frequency_index(tokens(corpus), max_count=50))
