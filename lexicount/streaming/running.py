"""Structured Streaming versions of the counting jobs.

Inputs are streaming DataFrames:

* corpus lines with the ``text_lines`` columns (``line_id, path, line_no,
  text, loaded_at``), read in ``loaded_at`` order, for example from a folder
  of parquet files that keeps receiving new files;
* batch counts with the ``count_batches`` columns, in ``counted_at`` order;
* a watched folder of text files (:func:`folder_lines`).

Loading is at least once: copies of a line (equal ``line_id``, equal
``loaded_at``) may arrive in different micro-batches.  They are removed with
``dropDuplicatesWithinWatermark`` on the event time, so the dedup state holds
only the ids seen within the watermark delay instead of every id ever seen.
Rows older than the watermark are treated by Spark as late; the delay must
cover how far the input can run out of ``loaded_at`` order.

The aggregations are ordinary streaming aggregations: their state is kept in
the query's checkpoint, so a query stopped and restarted from the same
checkpoint neither loses nor recounts a line.  Between micro-batches the state
lies in RocksDB on the executors' disks, so it may outgrow their memory.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lexicount.operators.tokenize import tokens, words
from lexicount.sources.corpus import TEXT_LINES_SCHEMA, base_name, folder_line_columns, visible_files
from lexicount.streaming.steps import read_steps, write_steps

_STORE = "spark.sql.streaming.stateStore"
#: Remembered lines and words grow with the corpus: all stores of an executor share a fixed amount of memory.
_STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STORE}.rocksdb.allowFAllocate": "false",
}

#: A watched folder takes in files of any age.
ANY_AGE = "36500d"


def _once(rows: DataFrame, time: str, keys: list[str], delay: str | None) -> DataFrame:
    """Rows with new keys.

    Every key is remembered, so copies are recognised and late rows counted
    however late they are.  A ``delay`` bounds the memory instead: keys are
    forgotten, and later rows dropped, once they are that far behind.
    """
    if delay is None:
        return rows.dropDuplicates(keys)
    return rows.withWatermark(time, delay).dropDuplicatesWithinWatermark(keys)


def distinct_lines(lines: DataFrame, delay: str | None = None) -> DataFrame:
    """Corpus lines ``(line_id, doc, text, loaded_at)``, each ``line_id`` once."""
    rows = lines.select("line_id", base_name(F.col("path")).alias("doc"), "text", "loaded_at")
    return _once(rows, "loaded_at", ["line_id"], delay)


def running_word_counts(lines: DataFrame, profile: str = "index", delay: str | None = None) -> DataFrame:
    """Running ``(word, n)`` totals of non-empty words; emit with ``update`` or ``complete`` mode."""
    found = words(distinct_lines(lines, delay), profile, keys=())
    return found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_stop_words(lines: DataFrame, min_count: int = 4000, delay: str | None = None) -> DataFrame:
    """Running stop words (stop-word profile, inclusive ``min_count``); counts only grow."""
    return running_word_counts(lines, "stopword", delay).where(F.col("n") >= F.lit(min_count))


def running_vocabulary_size(lines: DataFrame, delay: str | None = None) -> DataFrame:
    """Running ``(doc, n_distinct)``; a word seen again later does not raise the count.

    The ``(doc, word)`` dedup keeps one state entry per distinct pair, the
    same rows the batch job shuffles, spread over the state store by hash.
    """
    pairs = tokens(distinct_lines(lines, delay), "index").dropDuplicates(["doc", "word"])
    return pairs.groupBy("doc").agg(F.count(F.lit(1)).alias("n_distinct"))


def running_batch_totals(batches: DataFrame, delay: str | None = None) -> DataFrame:
    """Running ``(word, n)`` over partial counts, each ``(batch_id, word)`` once."""
    distinct = _once(batches.where(F.col("word") != ""), "counted_at", ["batch_id", "word"], delay)
    return distinct.groupBy("word").agg(F.sum("n").cast("long").alias("n"))


def folder_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``(doc, text)`` lines from text files arriving in ``folder``.

    Each new file is read once (the file source records processed files in
    the checkpoint), with the same rules as the batch folder reader: files
    whose name starts with ``_`` or ``.`` and files in subfolders are
    skipped, ``.gz`` files are gunzipped, and invalid UTF-8 becomes U+FFFD.
    """
    reader = spark.readStream.format("text").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(folder)
    return raw.where(visible_files(folder)).select(*folder_line_columns())


def running_folder_stop_words(spark: SparkSession, folder: str, min_count: int = 4000) -> DataFrame:
    """Running stop words over a watched folder; every file counts once."""
    found = words(folder_lines(spark, folder), "stopword", keys=())
    counts = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_count))


def text_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Read a folder of ``text_lines`` parquet files as a stream, oldest files first."""
    return (
        spark.readStream.schema(TEXT_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .parquet(folder)
    )


def _started(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that keeps its state on disk; the session's settings stay as they were."""
    before = {name: spark.conf.get(name, None) for name in _STATE_ON_DISK}
    try:
        for name, value in _STATE_ON_DISK.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def store_totals(totals: DataFrame, path: str, checkpoint: str):
    """Start a query that stores the totals that each micro-batch changed; :func:`stored_totals` reads them.

    ``totals`` is one of this module's running aggregates.  Steps are named
    after the checkpoint and the micro-batch: one replayed after a failure
    replaces itself, while a query with a new checkpoint adds its own.
    """
    source = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def store(batch: DataFrame, batch_id: int) -> None:
        write_steps(batch.withColumn("step", F.lit(f"{source}-{batch_id}")), path)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
    return _started(totals.sparkSession, writer)


def stored_totals(spark: SparkSession, path: str, key: str = "word", total: str = "n") -> DataFrame:
    """``(key, total)``: the latest total of each key, which is its highest, since counts only grow."""
    return read_steps(spark, path, f"{key} string, {total} long").groupBy(key).agg(F.max(total).alias(total))


def store_index(lines: DataFrame, root: str, checkpoint: str, delay: str | None = None):
    """Start a query that adds the term frequencies of each micro-batch of corpus lines to a stored index.

    After every micro-batch :func:`lexicount.plans.upsert.stored_frequency_index`
    equals ``frequency_index`` over the lines read so far.  An index belongs to
    one checkpoint: a new one counts lines again.
    """
    found = words(distinct_lines(lines, delay), "index")

    def store(batch: DataFrame, batch_id: int) -> None:
        tf = batch.groupBy("word", "doc").agg(F.count(F.lit(1)).alias("tf"))
        write_steps(tf.withColumn("step", F.lit(str(batch_id))), f"{root}/term_frequencies")

    return _started(lines.sparkSession, found.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store))
