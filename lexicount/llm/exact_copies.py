"""Exact deduplication of texts through a stateful stream of digests.

Every document is reduced to a fingerprint (digest, id, where it was read).
The fingerprints flow through a streaming aggregation whose state lives on
disk (RocksDB, saved to the checkpoint folder), is keyed by digest and never
expires, so the same state can take in further documents on later runs.  For
each digest it retains the document that stays, its location and the number of
copies.  Documents whose digest was met more than once are then compared on
their full bytes.  Only DataFrame functions run on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexicount.llm.id_filter import possible_rows, rows_without
from lexicount.sources.locations import fresh_location, written_table

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256(text: Column) -> Column:
    """The SHA-256 digest of a text's UTF-8 bytes, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


class SeenTexts:
    """The keyed state of all texts met so far, in a folder of its own.

    ``add`` streams parquet fingerprints that arrived since the last call into
    the state; ``groups`` reads the state back.
    """

    def __init__(self, spark: SparkSession, fingerprints: str, location: str):
        self.session = spark.newSession()
        self.session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
        self.session.conf.set(_STORE, _ROCKSDB)
        # Many small stores: do not reserve disk space ahead for each.
        self.session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
        self.fingerprints, self.location = fingerprints, location

    def add(self) -> None:
        """Take in all fingerprint files that the state has not seen yet."""
        schema = self.session.read.parquet(self.fingerprints).schema
        groups = (
            self.session.readStream.schema(schema)
            .parquet(self.fingerprints)
            .groupBy("digest")
            .agg(F.max(F.struct("id", "row", "file")).alias("stays"), F.count("*").alias("copies"))
        )
        query = (
            groups.writeStream.outputMode("update")
            .format("noop")
            .option("checkpointLocation", self.location)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def groups(self) -> DataFrame:
        """One row per digest: the document that stays (id, row, file) and the number of copies."""
        state = self.session.read.format("statestore").load(self.location)
        return state.select("key.digest", F.col("value.max").alias("stays"), F.col("value.count").alias("copies"))


def _told_apart(rows: DataFrame) -> DataFrame:
    """Marks for rows whose digest belongs to several texts, grouped by the texts themselves."""
    equal = Window.partitionBy("digest", "text")
    last = equal.orderBy(F.col("id").desc_nulls_last())
    return rows.select(
        "id",
        F.max("id").over(equal).alias("keep_id"),
        F.count("*").over(equal).alias("group_size"),
        (F.row_number().over(last) == 1).alias("kept"),
        "digest",
    )


def mark_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """For each row of ``docs``, whether it stays when only one of each set of equal texts may.

    Texts are equal when their bytes are; a null text counts as empty.  Of
    equal texts the row with the largest id stays; rows without an id stay
    only if none has one, and of rows that repeat an id and a text one stays.
    Returns the id column, ``keep_id``, ``group_size``, ``kept`` and
    ``digest``.  Texts that share a digest without being equal are told apart.
    Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    base = docs.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"), digest(text).alias("digest"))
    staged = fresh_location(spark, "fingerprints")
    base.select(
        "id", "digest", F.monotonically_increasing_id().alias("row"), F.input_file_name().alias("file")
    ).write.parquet(staged)
    seen = SeenTexts(spark, staged, fresh_location(spark, "seen-texts"))
    seen.add()
    saved = fresh_location(spark, "text-groups")
    seen.groups().write.parquet(saved)
    groups, fingerprints = spark.read.parquet(saved), spark.read.parquet(staged)

    repeated = possible_rows(base, "digest", groups.where("copies > 1").select("digest"))
    compared = fresh_location(spark, "compared-texts")
    (
        repeated.select("digest", "text")
        .distinct()
        .groupBy("digest")
        .agg(F.count("*").alias("texts"))
        .where("texts > 1")
        .write.parquet(compared)
    )
    unequal = spark.read.parquet(compared).select("digest")

    told = fingerprints.join(groups, "digest").select(
        "id",
        F.col("stays.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("stays.row")).alias("kept"),
        "digest",
    )
    if unequal.take(1):
        apart = possible_rows(base, "digest", unequal).join(unequal, "digest", "left_semi")
        told = told.join(unequal, "digest", "left_anti").unionByName(_told_apart(apart))
    return told.withColumnRenamed("id", id_column)


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each set of equal texts, by the rules of ``mark_copies``.

    Columns are unchanged.  Texts of documents without copies are not shuffled.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    name = F.xxhash64(F.col(f"`{id_column}`"), sha256(text))
    marks = mark_copies(docs, id_column, text_column).where("group_size > 1")
    marks = marks.groupBy(F.xxhash64(F.col(f"`{id_column}`"), "digest").alias("name"))
    rows = written_table(marks.agg(F.max("kept").alias("stays"), F.count("*").alias("rows")), "copies")
    left = rows_without(docs.withColumn("__name", name), "__name", rows.where("not stays").select("name"))
    repeated = rows.where("stays and rows > 1").select("name")
    if repeated.take(1):
        once = possible_rows(left, "__name", repeated).join(repeated, F.col("__name") == F.col("name"), "left_semi")
        left = rows_without(left, "__name", repeated).unionByName(once.dropDuplicates(["__name"]))
    return left.drop("__name")
