"""Landed files of JSON lines as a DataFrame of lines, whatever their extension.

A landed file is read whole (``wholetext``) and split on newlines, so every line keeps
its 1-based line number within the file.  Files are small gateway batches, so one file
per row is cheap, and the text source keeps the raw line that rescuing and malformed
line reporting need (a JSON reader would drop or reshape it).

Columns of a lines DataFrame: ``source_file`` (path relative to the landing root, with
a leading '/'), ``line_no``, ``_landed_at`` (the file's modification time, i.e. when it
appeared in the landing folder) and ``line``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ("source_file", "line_no", "_landed_at", "line")


#: The scheme and host of a file's address.
AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def relative_source(file_path: Column, landing_root: str) -> Column:
    """Turn the source's percent-encoded file URI into a path under the landing root.

    ``_metadata.file_path`` is a URI; '+' is literal there, so it is protected before
    decoding.  The result starts with '/', e.g. ``/landing/gw-03/batch-1.ndjson``.
    """
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    root = re.sub(AUTHORITY, "", landing_root).rstrip("/")
    return F.substring(F.regexp_replace(decoded, AUTHORITY, ""), len(root) + 1, 1 << 30)


def split_lines(files: DataFrame, landing_root: str) -> DataFrame:
    """One row per line of each whole-text file row, numbered from 1."""
    named = files.select(  # once per file, not per line
        relative_source(F.col("_metadata.file_path"), landing_root).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("_landed_at"),
        F.split(F.col("value"), "\n").alias("lines"),
    )
    return named.select("source_file", "_landed_at", F.posexplode("lines").alias("pos", "line")).select(
        "source_file",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "_landed_at",
        "line",
    )


def _text_reader(reader, pattern: str):
    return (
        reader.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
    )


def read_landing_stream(
    spark: SparkSession,
    landing_root: str,
    pattern: str = "*",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New landed files as a stream of lines; each file is read once, oldest first.

    The file source orders new files by modification time, which is the landing time,
    so micro-batches follow landing order.  A file that appears long after its own time is
    read all the same.  ``max_files_per_trigger`` caps a batch for large backlogs.
    """
    reader = _text_reader(spark.readStream, pattern).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return split_lines(reader.load(landing_root), landing_root)


def read_landing_batch(spark: SparkSession, landing_root: str, pattern: str = "*") -> DataFrame:
    """All landed files as lines, in one batch."""
    return split_lines(_text_reader(spark.read, pattern).load(landing_root), landing_root)


def lines_from_table(ping_lines: DataFrame) -> DataFrame:
    """A table of landed lines (source_file, line_no, landed_at, line) as a lines DataFrame."""
    return ping_lines.select(
        "source_file",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("landed_at").alias("_landed_at"),
        "line",
    )
