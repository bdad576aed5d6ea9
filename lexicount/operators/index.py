"""Index operators: document sets, inverted index and frequency index.

The index cutoff is on a word's total occurrences over the corpus (inclusive),
not on the number of documents.  Frequent words are removed *before* posting
lists are built, so no task ever collects the document list of a word such as
``the``; every posting list that is built has at most ``max_count`` entries.

Plan shape: term frequencies ``(word, doc, tf)`` are aggregated once.  Word
totals come from a partial sum over the same aggregate, and the frequent ones
among them are joined back on the word and a hash of the document.  A word
such as ``the`` thus has its rows spread over many tasks when they are
dropped; only the remaining rows, at most ``max_count`` per word, are then
brought together by word.

The inverted index is the frequency index without the counts, which keeps
``tf`` in both branches and so the shared exchange identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.tokens import render_frequency_postings, render_postings
from lexicount.operators.counts import term_frequencies


#: Tasks that share the rows of one frequent word before they are dropped, at least.
SPREAD = 64


def without_frequent(tf: DataFrame, max_count: int) -> DataFrame:
    """Rows of words with at most ``max_count`` occurrences; those of frequent words are spread over tasks."""
    totals = tf.groupBy("word").agg(F.sum("tf").alias("n"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    frequent = totals.where(F.col("n") > F.lit(max_count)).select("word", parts.alias("_part"), F.lit(True).alias("_frequent"))
    spread = tf.withColumn("_part", F.pmod(F.xxhash64("doc"), F.lit(SPREAD)).cast("int"))
    return spread.join(frequent, on=["word", "_part"], how="left").where("_frequent is null").drop("_part", "_frequent")


def document_sets(token_rows: DataFrame) -> DataFrame:
    """``(word, docs)`` for every non-empty word: its distinct documents, ascending by bytes.

    There is no cutoff, so the most frequent words list nearly every
    document; the list of one word is built in one task by definition of the
    result.  Documents are deduplicated per word before the collect, so that
    task receives one row per document, not one per occurrence.
    """
    pairs = term_frequencies(token_rows).select("word", "doc")
    return pairs.groupBy("word").agg(F.sort_array(F.collect_list("doc")).alias("docs"))


def inverted_index(token_rows: DataFrame, max_count: int = 4000) -> DataFrame:
    """``(word, docs)`` for non-empty words occurring at most ``max_count`` times."""
    postings = frequency_index(token_rows, max_count)
    return postings.select("word", F.transform("postings", lambda p: p["doc"]).alias("docs"))


def frequency_index(token_rows: DataFrame, max_count: int = 4000) -> DataFrame:
    """``(word, postings)``: ``postings`` is ``array<struct<doc, tf>>`` ascending by ``doc`` bytes.

    Only words whose total occurrences are at most ``max_count`` are rows; the
    ``tf`` values of a row sum to that total.
    """
    return postings_by_word(without_frequent(term_frequencies(token_rows), max_count))


def postings_by_word(tf: DataFrame) -> DataFrame:
    """``(word, postings)`` from term frequencies ``(word, doc, tf)``, postings ascending by ``doc`` bytes."""
    postings = F.sort_array(F.collect_list(F.struct(F.col("doc"), F.col("tf").cast("long").alias("tf"))))
    return tf.groupBy("word").agg(postings.alias("postings"))


def format_postings(index: DataFrame) -> DataFrame:
    """``(word, postings)`` with an inverted index's ``docs`` rendered as ``doc1,doc2``."""
    return index.select("word", render_postings(F.col("docs")).alias("postings"))


def format_frequency_postings(index: DataFrame) -> DataFrame:
    """``(word, postings)`` with a frequency index rendered as ``doc1#3,doc2#1``."""
    return index.select("word", render_frequency_postings(F.col("postings")).alias("postings"))
