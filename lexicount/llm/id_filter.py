"""Select documents by id without moving their texts between machines.

A set of ids is folded into bitmaps of a fixed total size (2 MB), which every
scan of the documents can test.  Only documents that pass take part in the
exact join that follows, so the texts of all others never leave their task.
With very many ids the bitmaps fill up and more documents join; the result
stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 24


def _place(column: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(_BITS)) + 1


def _flagged(docs: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """``docs`` with ``__maybe``: whether the id may be among ``ids`` (its first column)."""
    place = _place(F.col(ids.columns[0]))
    maps = (
        ids.where(F.col(ids.columns[0]).isNotNull())
        .groupBy(F.bitmap_bucket_number(place).alias("__bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__map"))
    )
    bit = F.bitmap_bit_position(_place(F.col(f"`{id_column}`")))
    byte = F.conv(F.hex(F.substring("__map", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, (bit % 8).cast("int")) == 1
    return (
        docs.withColumn("__bucket", F.bitmap_bucket_number(_place(F.col(f"`{id_column}`"))))
        .join(F.broadcast(maps), "__bucket", "left")
        .withColumn("__maybe", F.coalesce(hit & F.col(f"`{id_column}`").isNotNull(), F.lit(False)))
        .drop("__bucket", "__map")
    )


def possible_rows(docs: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose id is among ``ids``, and perhaps a few others."""
    return _flagged(docs, id_column, ids).where("__maybe").drop("__maybe")


def rows_without(docs: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not among ``ids``; rows without an id stay."""
    flagged = _flagged(docs, id_column, ids)
    gone = ids.select(F.col(ids.columns[0]).alias("__gone")).distinct()
    rest = flagged.where("__maybe")
    rest = rest.join(gone, rest[f"`{id_column}`"] == F.col("__gone"), "left_anti")
    return flagged.where(~F.col("__maybe")).unionByName(rest).drop("__maybe")
