"""Corpus sources: a table of loaded lines, or a folder of text files.

Both produce DataFrames with a ``doc`` column (a file's base name) and a
``text`` column (one line).  Line breaks are token delimiters, so one row per
line gives the same tokens as one row per whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


#: Rows of lines that one task tokenizes and counts, about.
TASK_LINES = 100_000


def task_count(rows: DataFrame, each: int = TASK_LINES, n_rows: int | None = None) -> int:
    """How many tasks get about ``each`` of the rows, no fewer than the session runs at a time.

    The rows are counted unless the caller knows their number, ``n_rows``.

    Left alone, Spark merges small pieces by their compressed size.  A few MB
    of compressed text grow to hundreds of MB where words are counted, so the
    pieces of a large table would outgrow a task's memory.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // each))


def base_name(path: Column) -> Column:
    """The part of a ``/``-separated path after its last ``/``, byte for byte."""
    return F.substring_index(path, "/", -1)


def corpus_lines(text_lines: DataFrame, with_line_no: bool = True, with_doc: bool = True) -> DataFrame:
    """One row per distinct line of a ``text_lines`` table: ``line_id, [doc,] [line_no,] text``.

    Loading is at least once, so a line may occur several times, always as
    exact copies with one ``line_id``; it counts once.  The rows are
    hash-partitioned on ``line_id``, which brings the copies of a line
    together and spreads the work evenly however skewed the documents are,
    and each partition then keeps distinct rows with a hash aggregate.
    Copies are rare, so a map-side partial dedup (what a plain ``distinct``
    adds) would build a hash table over almost all text for little gain; and
    deduplicating on ``line_id`` alone would need ``first()`` over strings,
    which Spark runs as a sort-based aggregate.  Only the columns a caller
    needs are kept, so the shuffle carries no more: corpus-wide word counts
    need neither the document nor the line number.  Each task gets about as
    many lines however large the table is.
    """
    columns = ["line_id"]
    if with_doc:
        columns.append(base_name(F.col("path")).alias("doc"))
    if with_line_no:
        columns.append("line_no")
    columns.append("text")
    return text_lines.select(*columns).repartition(task_count(text_lines), "line_id").distinct()


def load_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``text_lines`` parquet table."""
    return spark.read.parquet(path)


def load_corpus(spark: SparkSession, path: str, with_line_no: bool = False, with_doc: bool = True) -> DataFrame:
    """Read a ``text_lines`` table and return its distinct lines (see :func:`corpus_lines`)."""
    return corpus_lines(load_text_lines(spark, path), with_line_no, with_doc)


def _decoded_file_path() -> Column:
    # _metadata.file_path is a URI: percent-encoded, with '+' left literal.
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _depth(folder: str) -> int:
    """Number of segments in the absolute path of ``folder``, which may be a glob or hold ``..`` or ``//``."""
    session = SparkSession.active()
    path = session._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(session._jsc.hadoopConfiguration())
    return len([part for part in system.makeQualified(path).toUri().getPath().split("/") if part])


def read_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Read a folder of text files into ``(doc, text)`` lines, one row per line.

    * Only files directly in ``folder`` are read unless ``recursive``; then
      subfolders at any depth are read too.
    * A file is skipped when its name, or with ``recursive`` any folder on its
      path below ``folder``, starts with ``_`` or ``.`` (bookkeeping files
      such as ``_SUCCESS`` or ``.crc`` checksums).
    * Names ending in ``.gz`` are gunzipped; other files are split across
      tasks by the reader.
    * Lines end at LF, CRLF or a lone CR; a final terminator adds no empty
      line and an empty file gives no rows.  A leading UTF-8 byte-order mark
      is dropped, and invalid UTF-8 becomes U+FFFD.
    * ``doc`` is the file's own name, exactly as stored (spaces, ``#``, ``,``,
      ``+``, ``%`` and non-ASCII letters literal, ``.gz`` kept).
    """
    raw = spark.read.option("recursiveFileLookup", str(bool(recursive)).lower()).text(folder)
    return raw.where(visible_files(folder, recursive)).select(*folder_line_columns())


def visible_files(folder: str, recursive: bool = False) -> Column:
    """Filter on ``_metadata`` keeping files that are documents (see :func:`read_folder`)."""
    local = F.regexp_replace(_decoded_file_path(), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    segments = F.split(local, "/+")
    relative = F.array_join(F.slice(segments, F.lit(_depth(folder) + 2), F.size(segments)), "/")
    hidden = F.concat(F.lit("/"), relative).rlike("/[_.]")
    if not recursive:
        hidden = hidden | relative.contains("/")
    return ~hidden


def folder_line_columns() -> list[Column]:
    """``doc`` (the decoded file name) and ``text`` (the line, invalid UTF-8 replaced)."""
    return [
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("doc"),
        F.make_valid_utf8("value").alias("text"),
    ]


def read_text_lines(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Read a folder of text files into one ``text`` row per line (see :func:`read_folder`)."""
    return read_folder(spark, folder, recursive).select("text")
