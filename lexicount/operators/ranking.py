"""Ranked results over documents: their keywords, and the documents that match search requests.

Both leave out words that occur more than ``max_count`` times over all
documents, so a word has at most that many documents and can be weighed within
one task.  The best ``k`` rows are selected in every task before rows are
brought together, so neither a large document nor a broad request gathers all
its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexicount.functions.tokens import nonempty_words
from lexicount.operators.counts import term_frequencies
from lexicount.operators.index import without_frequent
from lexicount.operators.tokenize import words
from lexicount.sources.locations import written_table


def _best(scored: DataFrame, key: str, tie: str, k: int) -> DataFrame:
    """The ``k`` rows of highest ``score`` for each key, with their ``rank``; ties go to the smaller ``tie``."""
    order = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col(tie))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _with_document_frequency(tf: DataFrame) -> DataFrame:
    return tf.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("word")))


def document_keywords(corpus: DataFrame, k: int = 10, max_count: int = 4000) -> DataFrame:
    """``(doc, rank, word, tf, score)``: the ``k`` most characteristic words of each document.

    A word scores ``tf * ln(N / df)``, rounded to 6 decimals, where ``N`` is the
    number of documents of the corpus and ``df`` of those that contain the word.
    """
    documents = corpus.agg(F.count_distinct("doc")).scalar()
    indexed = _with_document_frequency(without_frequent(term_frequencies(words(corpus, "index")), max_count))
    score = F.round(F.col("tf") * F.log(documents / F.col("df")), 6)
    return _best(indexed.withColumn("score", score), "doc", "word", k).select("doc", "rank", "word", "tf", "score")


def search(documents: DataFrame, requests: DataFrame, k: int = 10, max_count: int = 4000) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that match each request best, by BM25.

    ``documents`` has ``doc_id`` and ``text``, ``requests`` has ``item_id`` and
    ``text``.  A document matches if it shares a word with the request that
    occurs at most ``max_count`` times over all documents; requests without a
    match have no row.  The usual constants 1.2 and 0.75 apply, lengths count
    all non-empty words, and scores are rounded to 6 decimals.
    """
    sized = documents.select("doc_id", F.size(nonempty_words(F.col("text"))).alias("length"))
    total, mean = F.count(F.lit(1)), F.avg("length")
    n, average = sized.agg(total).scalar(), sized.agg(mean).scalar()
    asked = requests.select("item_id", F.explode(F.array_distinct(nonempty_words(F.col("text")))).alias("word"))
    tf = term_frequencies(words(documents.withColumnRenamed("doc_id", "doc"), "index"))
    # Written first, the requested words have a known size: unless they are very many, Spark broadcasts them
    # and drops all other words before it counts and moves any.
    tf = tf.join(written_table(asked.select("word").distinct(), "requested-words"), "word", "left_semi")
    hits = _with_document_frequency(without_frequent(tf, max_count)).join(asked.distinct(), "word")
    hits = hits.withColumnRenamed("doc", "doc_id").join(sized, "doc_id")
    rarity = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = 2.2 * F.col("tf") / (F.col("tf") + 1.2 * (0.25 + 0.75 * F.col("length") / average))
    scored = hits.groupBy("item_id", "doc_id").agg(F.round(F.sum(rarity * weight), 6).alias("score"))
    return _best(scored, "item_id", "doc_id", k).select("item_id", "rank", "doc_id", "score")
