"""Queries over a folder of parquet tables, one function per result.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``text_lines.parquet``, ``count_batches.parquet`` and
``result_shards.parquet``, and returns a DataFrame.  Functions that exercise a
writing job write to a fresh location under the session's checkpoint folder
and return the rows read back from the written files, or, where the text
format cannot carry a result losslessly (document names may contain ``,`` and
``#``), the typed result, written once as parquet so the text file and the
returned rows come from one computation.

``the corpus`` is the distinct lines of ``text_lines``
(:func:`lexicount.sources.corpus.corpus_lines`); a document is a file's base
name.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators import cleaning, counts, index, matching, phrases, ranking, spelling, trends
from lexicount.operators.tokenize import raw_token_words, raw_tokens, tokens, words
from lexicount.plans import jobs, upsert
from lexicount.sources import result_files
from lexicount.sources.corpus import load_corpus
from lexicount.sources.locations import fresh_location, written_table
from lexicount.sources.text_output import (
    comma_line,
    read_lines,
    read_shard_lines,
    with_position,
    write_lines,
)


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_corpus(spark, _table(tables_dir, "text_lines"))


def _words_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines without document names, for corpus-wide word counts."""
    return load_corpus(spark, _table(tables_dir, "text_lines"), with_doc=False)


def _shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_table(tables_dir, "result_shards"))


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_table(tables_dir, "count_batches"))


def _read_comma_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(word, n)`` from ``word,n`` lines; words never contain a comma."""
    lines = read_lines(spark, path)
    return lines.select(
        F.substring_index("line", ",", 1).alias("word"),
        F.substring_index("line", ",", -1).cast("long").alias("n"),
    )


# -- corpus and tokens ------------------------------------------------------


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines: ``line_id, doc, line_no, text``."""
    return load_corpus(spark, _table(tables_dir, "text_lines"), with_line_no=True)


def index_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc, word)`` per token occurrence, index profile, empty words included."""
    return tokens(_corpus(spark, tables_dir), "index")


def stopword_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc, word)`` per token occurrence, stop-word profile, empty words included."""
    return tokens(_corpus(spark, tables_dir), "stopword")


def split_index_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, raw_tokens)``: unstripped index-profile tokens of each line."""
    return raw_tokens(_words_corpus(spark, tables_dir), "index")


def split_stopword_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, raw_tokens)``: unstripped stop-word-profile tokens of each line."""
    return raw_tokens(_words_corpus(spark, tables_dir), "stopword")


def strip_non_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(raw_token, word, n)``: each distinct raw index token, its word and its occurrences."""
    return raw_token_words(_words_corpus(spark, tables_dir), "index")


# -- counts -----------------------------------------------------------------


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)`` for every non-empty word, index profile, no threshold."""
    return counts.word_counts(words(_words_corpus(spark, tables_dir), "index"))


def word_counts_stopword_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)`` for every non-empty word, stop-word profile, no threshold."""
    return counts.word_counts(words(_words_corpus(spark, tables_dir), "stopword"))


def tokenizer_profile_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n_index, n_stopword)`` for words whose totals differ between the profiles."""
    return counts.profile_diff(_words_corpus(spark, tables_dir))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, doc, tf)`` for every non-empty word and document containing it."""
    return counts.term_frequencies(words(_corpus(spark, tables_dir), "index"))


def document_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n_docs, n)`` for every non-empty word."""
    return counts.document_frequencies(counts.term_frequencies(words(_corpus(spark, tables_dir), "index")))


def document_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, docs)`` for every non-empty word, with no frequency cutoff."""
    return index.document_sets(words(_corpus(spark, tables_dir), "index"))


def ngram_counts(spark: SparkSession, tables_dir: str, size: int = 3) -> DataFrame:
    """``(phrase, n, n_docs)`` for every run of ``size`` words, also across line ends."""
    return phrases.sequence_counts(spark.read.parquet(_table(tables_dir, "text_lines")), size)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(first_word, second_word, n, score)`` of neighbouring words that occur together more than chance allows."""
    return phrases.collocations(spark.read.parquet(_table(tables_dir, "text_lines")))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n, correction, correction_n, edits)``: words that are probably misspelled, each with its correction."""
    return spelling.spelling_variants(written_table(word_counts(spark, tables_dir), "word_counts"))


def trending_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``(day, rank, word, n, score)``: the words whose share of each day's new text rises most above the week before."""
    return trends.trending_words(spark.read.parquet(_table(tables_dir, "text_lines")), k)


def merge_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)``: batch counts merged, each ``(batch_id, word)`` once, empty word dropped."""
    return counts.merge_word_counts(_batches(spark, tables_dir))


def merged_stop_words(spark: SparkSession, tables_dir: str, min_count: int = 4000) -> DataFrame:
    """Merged batch totals of at least ``min_count``, written as one sorted file and read back."""
    out = fresh_location(spark, "merged_stop_words")
    jobs.merged_stop_words_job(spark, _table(tables_dir, "count_batches"), out, min_count)
    return _read_comma_counts(spark, out)


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc, n_distinct)``, the empty word counted; also written as one sorted file."""
    result = written_table(counts.vocabulary_size(tokens(_corpus(spark, tables_dir), "index")), "vocabulary_size_rows")
    jobs.write_vocabulary_size(result, fresh_location(spark, "vocabulary_size"))
    return result


def vocabulary_size_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc, n_distinct)`` counting only non-empty words."""
    return counts.vocabulary_size(words(_corpus(spark, tables_dir), "index"), count_empty=False)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc, n_distinct)`` estimated with HyperLogLog++ sketches."""
    return counts.approx_vocabulary_size(tokens(_corpus(spark, tables_dir), "index"))


def approx_stop_words(spark: SparkSession, tables_dir: str, min_count: int = 4000) -> DataFrame:
    """Stop words with counts estimated from a sample of lines sized by the error bound."""
    return counts.approx_stop_words(_words_corpus(spark, tables_dir), min_count)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc, n_lines, n_tokens, n_empty)`` per document, index profile."""
    return counts.document_token_counts(_corpus(spark, tables_dir))


def corpus_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of corpus-wide measures for both profiles."""
    return counts.corpus_statistics(_corpus(spark, tables_dir))


# -- stop words and indexes, written as text ---------------------------------


def stop_words(spark: SparkSession, tables_dir: str, min_count: int = 4000) -> DataFrame:
    """Stop words written in ten shards, read back as ``(word, n)``."""
    out = fresh_location(spark, "stop_words")
    jobs.stop_words_job(spark, _table(tables_dir, "text_lines"), out, min_count)
    return _read_comma_counts(spark, out)


def stop_words_sharded(spark: SparkSession, tables_dir: str, min_count: int = 4000) -> DataFrame:
    """Stop words written in fifty shards, read back as ``(word, n)``."""
    out = fresh_location(spark, "stop_words_sharded")
    jobs.stop_words_sharded_job(spark, _table(tables_dir, "text_lines"), out, min_count)
    return _read_comma_counts(spark, out)


def stop_words_combined(spark: SparkSession, tables_dir: str, min_count: int = 4000) -> DataFrame:
    """Stop words from partial counts, one Snappy file, read back as ``(word, n)``."""
    out = fresh_location(spark, "stop_words_combined")
    jobs.stop_words_combined_job(spark, _table(tables_dir, "text_lines"), out, min_count)
    return _read_comma_counts(spark, out)


def stop_words_compressed(spark: SparkSession, tables_dir: str, min_count: int = 4000) -> DataFrame:
    """Stop words in one Snappy file, read back as ``(word, n)``."""
    out = fresh_location(spark, "stop_words_compressed")
    jobs.stop_words_compressed_job(spark, _table(tables_dir, "text_lines"), out, min_count)
    return _read_comma_counts(spark, out)


def inverted_index(spark: SparkSession, tables_dir: str, max_count: int = 4000) -> DataFrame:
    """``(word, docs)`` for words occurring at most ``max_count`` times; also written as text."""
    result = written_table(index.inverted_index(words(_corpus(spark, tables_dir), "index"), max_count), "inverted_index_rows")
    jobs.write_inverted_index(result, fresh_location(spark, "inverted_index"))
    return result


def frequency_index(spark: SparkSession, tables_dir: str, max_count: int = 4000) -> DataFrame:
    """``(word, postings)`` for words occurring at most ``max_count`` times; also written as text."""
    result = written_table(index.frequency_index(words(_corpus(spark, tables_dir), "index"), max_count), "frequency_index_rows")
    jobs.write_frequency_index(result, fresh_location(spark, "frequency_index"))
    return result


def format_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index with ``docs`` rendered as ``doc1,doc2``."""
    return index.format_postings(index.inverted_index(words(_corpus(spark, tables_dir), "index")))


def format_frequency_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency index with postings rendered as ``doc1#3,doc2#1``."""
    return index.format_frequency_postings(index.frequency_index(words(_corpus(spark, tables_dir), "index")))


# -- ranked and cleaned text ---------------------------------------------------


def document_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``(doc, rank, word, tf, score)``: the ten most characteristic words of each document."""
    return ranking.document_keywords(_corpus(spark, tables_dir), k)


def search_documents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ten rows of ``documents`` that match each ``benchmark`` text best."""
    documents, requests = (spark.read.parquet(_table(tables_dir, name)) for name in ("documents", "benchmark"))
    return ranking.search(documents, requests, k)


def boolean_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(request_id, doc)``: every document that matches the words, phrases and wildcards of each search request."""
    lines, requests = (spark.read.parquet(_table(tables_dir, name)) for name in ("text_lines", "search_requests"))
    return matching.matching_documents(lines, requests)


def remove_stop_words(spark: SparkSession, tables_dir: str, min_count: int = 4000) -> DataFrame:
    """``(line_id, doc, words)``: each line's words in order, without the corpus's stop words."""
    return cleaning.remove_stop_words(_corpus(spark, tables_dir), min_count)


# -- writers ------------------------------------------------------------------


def write_comma_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary sizes written as ``doc,n`` lines and read back as ``line``."""
    out = fresh_location(spark, "write_comma_text")
    result = counts.vocabulary_size(tokens(_corpus(spark, tables_dir), "index"))
    write_lines(result, out, comma_line(F.col("doc"), F.col("n_distinct")), "doc")
    return read_lines(spark, out)


def write_tab_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency index written as ``word<TAB>doc#tf,...`` lines and read back as ``line``."""
    out = fresh_location(spark, "write_tab_text")
    jobs.write_frequency_index(index.frequency_index(words(_corpus(spark, tables_dir), "index")), out)
    return read_lines(spark, out)


def write_compressed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as Snappy-compressed ``word,n`` lines and read back as ``line``."""
    out = fresh_location(spark, "write_compressed")
    result = word_counts(spark, tables_dir)
    write_lines(result, out, comma_line(F.col("word"), F.col("n")), "word", shards=8, codec="snappy")
    return read_lines(spark, out)


def write_sharded(spark: SparkSession, tables_dir: str, shards: int = 50) -> DataFrame:
    """Word counts written into at most ``shards`` files, read back with file and position.

    Returns ``(word, n, shard, position)``: ``shard`` is the number of the file
    a line was found in, ``position`` its 1-based line position there.
    """
    out = fresh_location(spark, "write_sharded")
    result = word_counts(spark, tables_dir)
    write_lines(result, out, comma_line(F.col("word"), F.col("n")), "word", shards=shards)
    lines = read_shard_lines(spark, out)
    return lines.select(
        F.substring_index("line", ",", 1).alias("word"),
        F.substring_index("line", ",", -1).cast("long").alias("n"),
        "shard",
        F.col("line_no").alias("position"),
    )


def sorted_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n, position)``: word counts with each word's rank in byte order."""
    return with_position(word_counts(spark, tables_dir), ["word"])


# -- result shards ------------------------------------------------------------


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ``word,n`` lines of stop-word shards as ``(run_id, word, n)``."""
    return result_files.parse_stop_words(_shards(spark, tables_dir))[0]


def read_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ``doc<TAB>n`` lines of vocabulary-size shards as ``(run_id, doc, n_distinct)``."""
    return result_files.parse_vocabulary_size(_shards(spark, tables_dir))[0]


def read_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid inverted-index lines as ``(run_id, word, docs)``."""
    return result_files.parse_inverted_index(_shards(spark, tables_dir))[0]


def read_frequency_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid frequency-index lines as ``(run_id, word, postings)``."""
    return result_files.parse_frequency_index(_shards(spark, tables_dir))[0]


def rejected_shard_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed non-blank shard lines of every kind: ``run_id, kind, shard, line_no, line``."""
    return result_files.rejected_lines(_shards(spark, tables_dir))


def merge_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's shards compacted into one file; returns ``(run_id, kind, position, line)``."""
    return jobs.merge_shards_job(spark, _table(tables_dir, "result_shards"), fresh_location(spark, "merge_shards"))


# -- incremental upserts -------------------------------------------------------


def frequency_index_upsert(spark: SparkSession, tables_dir: str, max_count: int = 4000) -> DataFrame:
    """Frequency index kept current by merging the days of ``text_lines`` into a stored index."""
    root = fresh_location(spark, "frequency_index_store")
    upsert.index_upsert(spark, _table(tables_dir, "text_lines"), root)
    return upsert.stored_frequency_index(spark, root, max_count)


def inverted_index_upsert(spark: SparkSession, tables_dir: str, max_count: int = 4000) -> DataFrame:
    """Inverted index kept current by merging the days of ``text_lines`` into a stored index."""
    root = fresh_location(spark, "inverted_index_store")
    upsert.index_upsert(spark, _table(tables_dir, "text_lines"), root)
    return upsert.stored_inverted_index(spark, root, max_count)


def vocabulary_size_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary sizes kept current by merging the days of ``text_lines`` into stored (doc, word) sets."""
    root = fresh_location(spark, "vocabulary_store")
    upsert.vocabulary_upsert(spark, _table(tables_dir, "text_lines"), root)
    return upsert.stored_vocabulary_size(spark, root)


def vocabulary_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(from_day, to_day, n_words)``: distinct words loaded in each range of days, from summaries stored per day."""
    root = fresh_location(spark, "daily_words_store")
    upsert.daily_words_upsert(spark, _table(tables_dir, "text_lines"), root)
    return upsert.vocabulary_by_period(spark, root)


def merge_word_counts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals kept current by merging the batches of ``count_batches`` into a stored table."""
    root = fresh_location(spark, "word_totals")
    upsert.word_totals_upsert(spark, _table(tables_dir, "count_batches"), root)
    return upsert.stored_word_totals(spark, root)


# -- reference statements -------------------------------------------------------

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The DuckDB statement in ``sql/<name>.sql`` that states what a query returns.

    The statements run over views named as the tables (``text_lines``,
    ``count_batches``, ``result_shards``); tests compare them with the Spark
    queries of this module.
    """
    return (SQL_DIR / f"{name}.sql").read_text()
