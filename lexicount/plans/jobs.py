"""Path-to-path jobs: read an input location, compute a result, write text files.

Each job takes an input location and an output location, fails if the output
location already exists (unless ``overwrite``), and writes headerless,
unquoted lines.  Thresholds, shard counts and codecs are parameters; the
defaults are a threshold of 4000, ten shards for stop words and one file otherwise.

========================  =====================  ==================================
Job                       Line                   Layout
========================  =====================  ==================================
stop words                ``word,n``             10 shards, each sorted by word
stop words, sharded       ``word,n``             50 shards, each sorted by word
stop words, combined      ``word,n``             one Snappy file sorted by word
stop words, compressed    ``word,n``             one Snappy file sorted by word
inverted index            ``word<TAB>d1,d2``     one file sorted by word
frequency index           ``word<TAB>d1#3,d2#1`` one file sorted by word
vocabulary size           ``doc<TAB>n``          one file sorted by doc
merged stop words         ``word,n``             one file sorted by word
========================  =====================  ==================================

Inputs: ``text_lines`` tables (parquet) for the corpus jobs, folders of text
files for the ``folder_*`` jobs, ``count_batches`` tables for merged stop
words and ``result_shards`` tables for shard compaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.tokens import render_frequency_postings, render_postings
from lexicount.operators import counts, index
from lexicount.operators.tokenize import tokens, words
from lexicount.sources.corpus import load_corpus, read_folder
from lexicount.sources.locations import written_table
from lexicount.sources.result_files import merge_shards
from lexicount.sources.text_output import comma_line, read_lines, tab_line, write_lines


def write_stop_words(result: DataFrame, output: str, shards: int = 10, codec: str | None = None, overwrite: bool = False) -> None:
    """Write ``(word, n)`` rows as ``word,n`` lines."""
    write_lines(result, output, comma_line(F.col("word"), F.col("n")), "word", shards, codec, overwrite)


def write_inverted_index(result: DataFrame, output: str, overwrite: bool = False) -> None:
    """Write ``(word, docs)`` rows as ``word<TAB>doc1,doc2`` lines in one file."""
    write_lines(result, output, tab_line(F.col("word"), render_postings(F.col("docs"))), "word", 1, None, overwrite)


def write_frequency_index(result: DataFrame, output: str, overwrite: bool = False) -> None:
    """Write ``(word, postings)`` rows as ``word<TAB>doc1#3,doc2#1`` lines in one file."""
    line = tab_line(F.col("word"), render_frequency_postings(F.col("postings")))
    write_lines(result, output, line, "word", 1, None, overwrite)


def write_vocabulary_size(result: DataFrame, output: str, overwrite: bool = False) -> None:
    """Write ``(doc, n_distinct)`` rows as ``doc<TAB>n`` lines in one file."""
    write_lines(result, output, tab_line(F.col("doc"), F.col("n_distinct")), "doc", 1, None, overwrite)


def stop_words_job(
    spark: SparkSession,
    input_path: str,
    output: str,
    min_count: int = 4000,
    shards: int = 10,
    codec: str | None = None,
    overwrite: bool = False,
) -> None:
    """Stop words of a ``text_lines`` table: words occurring at least ``min_count`` times.

    Spark's map-side partial aggregation plays the role of a combiner: each
    task pre-sums its counts and the threshold applies to the final total
    only, so partial counts below ``min_count`` still add.
    """
    result = counts.stop_words(load_corpus(spark, input_path, with_doc=False), min_count)
    write_stop_words(result, output, shards, codec, overwrite)


def stop_words_sharded_job(spark: SparkSession, input_path: str, output: str, min_count: int = 4000, overwrite: bool = False) -> None:
    """Stop words in 50 shards."""
    stop_words_job(spark, input_path, output, min_count, shards=50, overwrite=overwrite)


def stop_words_combined_job(spark: SparkSession, input_path: str, output: str, min_count: int = 4000, overwrite: bool = False) -> None:
    """Stop words summed from per-task partial counts, in one Snappy file."""
    stop_words_job(spark, input_path, output, min_count, shards=1, codec="snappy", overwrite=overwrite)


def stop_words_compressed_job(spark: SparkSession, input_path: str, output: str, min_count: int = 4000, overwrite: bool = False) -> None:
    """Stop words in one Snappy-compressed file."""
    stop_words_job(spark, input_path, output, min_count, shards=1, codec="snappy", overwrite=overwrite)


def inverted_index_job(spark: SparkSession, input_path: str, output: str, max_count: int = 4000, overwrite: bool = False) -> None:
    """Inverted index of a ``text_lines`` table for words occurring at most ``max_count`` times."""
    result = index.inverted_index(words(load_corpus(spark, input_path), "index"), max_count)
    write_inverted_index(result, output, overwrite)


def frequency_index_job(spark: SparkSession, input_path: str, output: str, max_count: int = 4000, overwrite: bool = False) -> None:
    """Frequency index of a ``text_lines`` table for words occurring at most ``max_count`` times."""
    result = index.frequency_index(words(load_corpus(spark, input_path), "index"), max_count)
    write_frequency_index(result, output, overwrite)


def vocabulary_size_job(spark: SparkSession, input_path: str, output: str, count_empty: bool = True, overwrite: bool = False) -> None:
    """Distinct words per document of a ``text_lines`` table."""
    result = counts.vocabulary_size(tokens(load_corpus(spark, input_path), "index"), count_empty)
    write_vocabulary_size(result, output, overwrite)


def merged_stop_words_job(spark: SparkSession, input_path: str, output: str, min_count: int = 4000, overwrite: bool = False) -> None:
    """Stop words from a ``count_batches`` table: merged totals of at least ``min_count``, one file."""
    merged = counts.merge_word_counts(spark.read.parquet(input_path))
    write_stop_words(counts.keep_frequent(merged, min_count), output, shards=1, overwrite=overwrite)


def folder_stop_words_job(
    spark: SparkSession,
    folder: str,
    output: str,
    min_count: int = 4000,
    shards: int = 10,
    overwrite: bool = False,
    codec: str | None = None,
) -> None:
    """Stop words of a folder of text files, ``word,n`` in at most ``shards`` files, compressed by ``codec``."""
    write_stop_words(counts.stop_words(read_folder(spark, folder), min_count), output, shards, codec, overwrite)


def folder_inverted_index_job(
    spark: SparkSession, folder: str, output: str, max_count: int = 4000, overwrite: bool = False, recursive: bool = False
) -> DataFrame:
    """Inverted index of a folder of text files, one file sorted by word; returns its rows.

    With ``recursive``, files of subfolders at any depth take part.
    """
    lines = read_folder(spark, folder, recursive)
    result = written_table(index.inverted_index(words(lines, "index"), max_count), "inverted_index_rows")
    write_inverted_index(result, output, overwrite)
    return result


def folder_frequency_index_job(spark: SparkSession, folder: str, output: str, max_count: int = 4000, overwrite: bool = False) -> DataFrame:
    """Frequency index of a folder of text files, one file sorted by word; returns its rows."""
    result = written_table(index.frequency_index(words(read_folder(spark, folder), "index"), max_count), "frequency_index_rows")
    write_frequency_index(result, output, overwrite)
    return result


def folder_vocabulary_size_job(spark: SparkSession, folder: str, output: str, overwrite: bool = False) -> DataFrame:
    """Distinct words per file name of a folder of text files, one file sorted by name; returns its rows."""
    result = written_table(counts.vocabulary_size(tokens(read_folder(spark, folder), "index")), "vocabulary_size_rows")
    write_vocabulary_size(result, output, overwrite)
    return result


def merge_shards_job(spark: SparkSession, input_path: str, output: str, overwrite: bool = False) -> DataFrame:
    """Compact each run of a ``result_shards`` table into one file, ``output/run_id=<id>/``.

    Lines are ranked per run (by key bytes, then line bytes) once and kept as
    a written table; each run's lines then go to one task (hash-partitioned
    by ``run_id``) and are written in rank order, runs in parallel.  Returns
    the ranked lines ``(run_id, kind, position, line)``.
    """
    merged = written_table(merge_shards(spark.read.parquet(input_path)), "merged_shard_lines")
    laid_out = (
        merged.repartition("run_id")
        .sortWithinPartitions("run_id", "position")
        .select("run_id", F.col("line").alias("value"))
    )
    laid_out.write.mode("overwrite" if overwrite else "errorifexists").partitionBy("run_id").text(output)
    return merged


def merge_output_folder(spark: SparkSession, source: str, output: str, separator: str = ",", overwrite: bool = False) -> None:
    """Compact the shard files of an output folder into one file ordered by key bytes.

    The key of a line is its text before the first ``separator`` (``,`` for
    stop words, a tab for the indexes and vocabulary sizes).  Compressed
    shards are read transparently; the sort is distributed and only the final
    write is one task.
    """
    lines = read_lines(spark, source)
    keyed = lines.withColumn("_key", F.substring_index(F.col("line"), separator, 1))
    write_lines(keyed, output, F.col("line"), "_key", 1, None, overwrite)
