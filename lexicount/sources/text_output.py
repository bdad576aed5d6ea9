"""Plain-text result files: writing ``key<SEP>value`` lines and reading them back.

Lines carry no header, quoting or escaping: a document name containing a comma
is written as it is.  Values are rendered with ``concat`` and written with the
text writer; the CSV writer would quote them.

Output layouts:

* ``shards=N`` hash-partitions rows by key into at most N files, so each key
  lands in exactly one file, and sorts each file by key bytes.  Spark writes
  no file for an empty shard, hence *at most* N.
* ``shards=1`` gives one file in key order: the sort is spread over the
  cluster, and the single task that writes the file only reads the sorted
  pieces one after another.
* ``codec`` compresses the files (``snappy``, ``gzip``, ...).

Writing to an existing location fails unless ``overwrite`` is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexicount.sources.locations import checkpoint_root


def comma_line(key: Column, value: Column) -> Column:
    """``key,value`` with the value rendered in decimal."""
    return F.concat(key, F.lit(","), value.cast("string"))


def tab_line(key: Column, value: Column) -> Column:
    """``key<TAB>value``."""
    return F.concat(key, F.lit("\t"), value.cast("string"))


def in_one_piece(df: DataFrame, key: str) -> DataFrame:
    """``df`` as one partition in the order of ``key``, however large it is.

    The pieces of a distributed sort are checkpointed and strung together in
    their order, so no task sorts or holds more than its own piece.
    """
    checkpoint_root(df.sparkSession)
    return df.orderBy(key).checkpoint().coalesce(1)


def write_lines(
    df: DataFrame,
    path: str,
    line: Column,
    key: str,
    shards: int = 1,
    codec: str | None = None,
    overwrite: bool = False,
) -> None:
    """Write ``line`` for every row of ``df`` as text, laid out by ``key`` (see module doc)."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = df.select(F.col(key).alias("_key"), line.alias("_line"))
    if shards == 1:
        laid_out = in_one_piece(rows, "_key")
    else:
        laid_out = rows.repartition(shards, "_key").sortWithinPartitions("_key")
    writer = laid_out.select(F.col("_line").alias("value")).write.mode("overwrite" if overwrite else "errorifexists")
    writer.option("compression", codec or "none").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files back as one ``line`` row per line (compressed files included)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def shard_number(file_name: Column) -> Column:
    """The number in a part file's name (``part-00007-...`` gives 7)."""
    return F.regexp_extract(file_name, r"part-(\d+)", 1).cast("int")


def read_shard_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an output folder as ``(shard, line_no, line)``: each line with its file and position.

    Lines of a file keep their order within a split, and the splits of a file
    are ordered by their start offset, so the position is a per-file window
    over ``(split start, row id)``; a file is one shard of bounded size.
    """
    raw = spark.read.text(path).select(
        shard_number(F.col("_metadata.file_name")).alias("shard"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_rid"),
        F.col("value").alias("line"),
    )
    w = Window.partitionBy("shard").orderBy("_start", "_rid")
    return raw.select("shard", F.row_number().over(w).cast("long").alias("line_no"), "line")


def with_position(df: DataFrame, order_by: list[str], name: str = "position") -> DataFrame:
    """Add a 1-based rank of each row in the total order ``order_by`` without one-task windows.

    The rows are range-partitioned and sorted across the cluster, tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, row
    index within the partition in the low bits) and checkpointed so the ids
    are fixed.  Per-partition row counts (one row per partition) become
    offsets, which are joined back by partition index; the running sum over
    them is the only unpartitioned window, and it sees one row per partition.
    The order columns must identify a row, otherwise ties get an arbitrary
    but gap-free order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    joined = tagged.withColumn("_part", part).join(offsets, on="_part", how="inner")
    return joined.select(
        *df.columns,
        (F.col("_offset") + local + F.lit(1)).cast("long").alias(name),
    )
