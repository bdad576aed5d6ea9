"""Clean lines of the corpus's own stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.tokens import nonempty_words
from lexicount.operators.counts import stop_words
from lexicount.operators.index import SPREAD


def remove_stop_words(corpus: DataFrame, min_count: int = 4000) -> DataFrame:
    """``(line_id, doc, words)``: each line's words in order, without those occurring ``min_count`` times or more.

    The corpus has one row per distinct line.  A line with no words left has an
    empty array.  Occurrences are matched with the stop words on the word and a
    hash of the line, so those of a frequent word are spread over many tasks.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    frequent = stop_words(corpus, min_count).select("word", parts.alias("_part"))
    part = F.pmod(F.xxhash64("line_id"), F.lit(SPREAD)).cast("int").alias("_part")
    found = corpus.select("line_id", "doc", part, F.posexplode(nonempty_words(F.col("text"), "stopword")).alias("at", "word"))
    left = found.join(frequent, ["word", "_part"], "left_anti").select("line_id", "doc", F.struct("at", "word").alias("entry"))
    # Every line takes part with a null entry, which collect_list leaves out.
    every = corpus.select("line_id", "doc", F.lit(None).cast(left.schema["entry"].dataType).alias("entry"))
    lines = left.unionByName(every).groupBy("line_id", "doc").agg(F.sort_array(F.collect_list("entry"))["word"].alias("words"))
    return lines.select("line_id", "doc", "words")
