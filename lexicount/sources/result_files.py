"""Parsing the line formats of earlier runs' output shards back into typed rows.

Input is a DataFrame of shard lines ``(run_id, shard, line_no, line)`` -- the
``result_shards`` table, or a written output folder read with
:func:`lexicount.sources.text_output.read_shard_lines` plus a ``run_id``.

Rows equal in ``(run_id, shard, line_no)`` are copies of one line and count
once.  A trailing CR is not part of a line and blank lines are skipped.  Each
reader returns ``(valid, rejected)``: typed rows for well-formed lines, and the
non-blank malformed lines with ``run_id, shard, line_no, line``, set aside
rather than dropped.

Formats, as written by the jobs of :mod:`lexicount.plans.jobs`:

========================  ==========================
``stop_words``            ``word,count``
``vocabulary_size``       ``doc<TAB>count``
``inverted_index``        ``word<TAB>doc1,doc2``
``frequency_index``       ``word<TAB>doc1#3,doc2#1``
========================  ==========================

Document names are unescaped, so they may contain ``,`` or ``#``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# (?s) lets '.' match every character, including CR and other line separators
# that may sit inside a line; \z anchors at the very end, where '$' would also
# accept a trailing line separator.
_STOP_WORD_LINE = r"^([^,]+),([0-9]+)\z"
_VOCABULARY_LINE = r"(?s)^(.+)\t([0-9]+)\z"
_INDEX_LINE = r"(?s)^([^\t]+)\t(.+)\z"
_POSTING_ENTRY = r"(?s)^(.+)#([0-9]+)\z"
# Entries of a frequency index split at each comma directly preceded by
# '#' and digits (a tf).  A line holds no line feed, so one can stand for such
# a comma.
_COUNT_AND_COMMA = r"(#[0-9]+),"

REJECT_COLUMNS = ["run_id", "shard", "line_no", "line"]


def clean_shard_lines(shards: DataFrame, kind: str | None = None) -> DataFrame:
    """Distinct shard lines of one ``kind`` with a trailing CR removed and blank lines dropped."""
    rows = shards
    if kind is not None:
        rows = rows.where(F.col("kind") == F.lit(kind))
    rows = rows.select("run_id", "shard", "line_no", "line").dropDuplicates(["run_id", "shard", "line_no"])
    rows = rows.select("run_id", "shard", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line"))
    return rows.where(_not_blank(F.col("line")))


def _digits_to_long(digits: Column) -> Column:
    return digits.try_cast("long")


def _not_blank(line: Column) -> Column:
    return ~line.rlike(r"^\s*$")


def _split(rows: DataFrame, valid: Column, typed: list[Column]) -> tuple[DataFrame, DataFrame]:
    flagged = rows.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    good = flagged.where("_valid").select(*typed)
    bad = flagged.where(~F.col("_valid")).select(*REJECT_COLUMNS)
    return good, bad


def parse_stop_words(shards: DataFrame, kind: str | None = "stop_words") -> tuple[DataFrame, DataFrame]:
    """``(run_id, word, n)`` from ``word,count`` lines."""
    rows = clean_shard_lines(shards, kind)
    n = _digits_to_long(F.regexp_extract("line", _STOP_WORD_LINE, 2))
    valid = F.col("line").rlike(_STOP_WORD_LINE) & n.isNotNull()
    return _split(rows, valid, ["run_id", F.regexp_extract("line", _STOP_WORD_LINE, 1).alias("word"), n.alias("n")])


def parse_vocabulary_size(shards: DataFrame, kind: str | None = "vocabulary_size") -> tuple[DataFrame, DataFrame]:
    """``(run_id, doc, n_distinct)`` from ``doc<TAB>count`` lines; ``doc`` is all before the last tab."""
    rows = clean_shard_lines(shards, kind)
    n = _digits_to_long(F.regexp_extract("line", _VOCABULARY_LINE, 2))
    valid = F.col("line").rlike(_VOCABULARY_LINE) & n.isNotNull()
    return _split(
        rows, valid, ["run_id", F.regexp_extract("line", _VOCABULARY_LINE, 1).alias("doc"), n.alias("n_distinct")]
    )


def parse_inverted_index(shards: DataFrame, kind: str | None = "inverted_index") -> tuple[DataFrame, DataFrame]:
    """``(run_id, word, docs)`` from ``word<TAB>doc1,doc2`` lines.

    ``docs`` is the text after the first tab split at every comma, in line
    order; a name containing a comma comes back as two entries.
    """
    rows = clean_shard_lines(shards, kind)
    valid = F.col("line").rlike(_INDEX_LINE)
    docs = F.split(F.regexp_extract("line", _INDEX_LINE, 2), ",", -1)
    return _split(rows, valid, ["run_id", F.regexp_extract("line", _INDEX_LINE, 1).alias("word"), docs.alias("docs")])


def parse_frequency_index(shards: DataFrame, kind: str | None = "frequency_index") -> tuple[DataFrame, DataFrame]:
    """``(run_id, word, postings)`` from ``word<TAB>doc#tf,doc#tf`` lines.

    Entries split at each comma directly preceded by ``#`` and digits, and
    each entry at its last ``#``, so names containing ``,`` or ``#`` survive.
    A line is valid when it has a tab, a non-empty word before it, and every
    entry has a non-empty name and only digits after its last ``#``.
    """
    rows = clean_shard_lines(shards, kind)
    tab = F.instr(F.col("line"), "\t")
    word = F.when(tab > 0, F.substring_index(F.col("line"), "\t", 1))
    rest = F.when(tab > 0, F.expr("substring(line, instr(line, '\t') + 1)"))
    entries = F.split(F.regexp_replace(rest, _COUNT_AND_COMMA, "$1\n"), "\n", -1)
    parsed = F.transform(
        entries,
        lambda e: F.struct(
            F.regexp_extract(e, _POSTING_ENTRY, 1).alias("doc"),
            _digits_to_long(F.regexp_extract(e, _POSTING_ENTRY, 2)).alias("tf"),
            e.rlike(_POSTING_ENTRY).alias("ok"),
        ),
    )
    staged = rows.select(*REJECT_COLUMNS, word.alias("_word"), parsed.alias("_entries"))
    valid = (
        (F.length("_word") > 0)
        & F.forall("_entries", lambda p: p["ok"] & p["tf"].isNotNull())
    )
    postings = F.transform("_entries", lambda p: F.struct(p["doc"].alias("doc"), p["tf"].alias("tf")))
    return _split(staged, valid, ["run_id", F.col("_word").alias("word"), postings.alias("postings")])


def shard_line_key(kind: Column, line: Column) -> Column:
    """A line's key: text before the first comma for stop words, else before the first tab.

    A line without the separator is its own key.
    """
    return F.when(kind == F.lit("stop_words"), F.substring_index(line, ",", 1)).otherwise(
        F.substring_index(line, "\t", 1)
    )


def merge_shards(shards: DataFrame) -> DataFrame:
    """Compact each run's shards into one ordering: ``(run_id, kind, position, line)``.

    Malformed lines are kept as they are.  ``position`` runs from 1 to the
    run's line count, ascending by key bytes, then by line bytes.  A run is
    one output file, so its lines are ranked by a window partitioned by
    ``run_id``; different runs rank in parallel.
    """
    rows = shards.select("run_id", "kind", "shard", "line_no", "line").dropDuplicates(["run_id", "shard", "line_no"])
    rows = rows.select("run_id", "kind", F.regexp_replace("line", r"\r\z", "").alias("line"))
    rows = rows.where(_not_blank(F.col("line"))).withColumn("_key", shard_line_key(F.col("kind"), F.col("line")))
    w = Window.partitionBy("run_id").orderBy("_key", "line")
    return rows.select("run_id", "kind", F.row_number().over(w).cast("long").alias("position"), "line")


def rejected_lines(shards: DataFrame) -> DataFrame:
    """The malformed non-blank lines of every kind, as set aside by the four readers.

    Columns ``run_id, kind, shard, line_no, line`` (the line without a
    trailing CR); copies of a line appear once.
    """
    parsers = {
        "stop_words": parse_stop_words,
        "vocabulary_size": parse_vocabulary_size,
        "inverted_index": parse_inverted_index,
        "frequency_index": parse_frequency_index,
    }
    parts = [parse(shards, kind)[1].select("run_id", F.lit(kind).alias("kind"), "shard", "line_no", "line") for kind, parse in parsers.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
