"""Connected components of a table of links, by alternating star contraction.

Each step joins every node's neighbours to the smallest of them, first the
larger neighbours and then the smaller ones; the links end as stars around the
smallest node of each component.  Nothing is gathered on the driver, and every
step is written to the checkpoint folder, so a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.sources.locations import written_table


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    joined = both.join(least.select(F.col("a").alias("a_"), F.least("a", "m").alias("m")), F.col("a") == F.col("a_"))
    return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from the larger node a to the smaller node b."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "a_")
    joined = edges.join(least, F.col("a") == F.col("a_"))
    return joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a_", "m"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it is connected to.

    ``links`` has columns ``a`` and ``b``; order, repeats, loops and nulls do
    not matter.  Returns ``node``, ``component`` for every node with a link to
    another one, the smallest node itself included.
    """
    edges = written_table(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before, now = None, _state(edges)
    while now[0] and now != before:
        edges = written_table(_small_star(_large_star(edges).distinct()).distinct(), "links")
        before, now = now, _state(edges)
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
