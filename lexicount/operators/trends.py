"""Words whose share of the newly loaded text rises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexicount.operators.tokenize import words
from lexicount.sources.locations import written_table

_MICROS_PER_DAY = 86_400_000_000


def trending_words(text_lines: DataFrame, k: int = 10, days_before: int = 7) -> DataFrame:
    """``day, rank, word, n, score``: the ``k`` words that rise most on each UTC day of ``loaded_at``.

    A word's ``n`` occurrences are compared with those expected from its share
    of the ``days_before`` calendar days before, in standard deviations.  Days
    without the word count as zero.  Copies of a line count once; lines
    without a time are left out, and so are the first ``days_before`` days.
    """
    number = F.floor(F.unix_micros("loaded_at") / F.lit(_MICROS_PER_DAY)).cast("int").alias("number")
    lines = text_lines.where(F.col("loaded_at").isNotNull()).select("line_id", "text", number).repartition("line_id").distinct()
    daily = written_table(words(lines, keys=("number",)).groupBy("number", "word").agg(F.count("*").alias("n")), "daily-words")
    # One row per day.
    totals = daily.groupBy("number").agg(F.sum("n").alias("total"))
    earlier = totals.select(F.col("number").alias("before"), F.col("total").alias("part"))
    in_reach = F.col("before").between(F.col("number") - days_before, F.col("number") - 1)
    totals = totals.join(earlier, in_reach, "left").groupBy("number", "total").agg(F.coalesce(F.sum("part"), F.lit(0)).alias("total_before"))
    first = text_lines.agg(F.floor(F.min(F.unix_micros("loaded_at")) / F.lit(_MICROS_PER_DAY))).scalar()

    week = Window.partitionBy("word").orderBy("number").rangeBetween(-days_before, -1)
    counted = daily.withColumn("n_before", F.coalesce(F.sum("n").over(week), F.lit(0))).join(totals, "number")
    expected = F.col("total") * (F.col("n_before") + 1) / (F.col("total_before") + 1)
    scored = counted.where(F.col("number") >= first + days_before).withColumn("score", F.round((F.col("n") - expected) / F.sqrt(expected), 6))
    order = Window.partitionBy("number").orderBy(F.col("score").desc(), "word")
    best = scored.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select(F.date_from_unix_date("number").alias("day"), "rank", "word", "n", "score")
