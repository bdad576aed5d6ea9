"""Where jobs put intermediate and scratch output.

Scratch data lives under the folder the cluster names in
``spark.checkpoint.dir``, a shared file system every executor can reach.  The
setting is read from the session; only when it is unset in a local session
(a test) does the library create a folder of its own and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When none is configured, a local session (``local[...]`` master, as in
    tests) gets a temporary folder of its own; any other session raises,
    since a folder on one machine's disk is not reachable from the others.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on a shared file system")
        configured = tempfile.mkdtemp(prefix="lexicount-checkpoint-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as parquet under the checkpoint folder and return the written table.

    Used where one result feeds several outputs (a text file and the typed
    rows), so it is computed once and its lineage ends at the written files.
    Nothing reads the write's shuffle files again, so Spark removes them at
    once; a job of many steps holds those of one step at a time.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    before = spark.conf.get(_REMOVE_SHUFFLE_FILES, "false")
    spark.conf.set(_REMOVE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLE_FILES, before)
    return spark.read.parquet(path)
