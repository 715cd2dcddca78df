"""Landing stage: directory listings, header checks and reading files as lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookmart.schemas import BRONZE_HEADER

_BOM = "﻿"


def landing_files(lines: DataFrame) -> DataFrame:
    """One row per staged file: stage, upload time, size in UTF-8 bytes and line count.

    The size counts every line plus its line feed, byte-order mark and
    carriage returns included. Lines are aggregated map-side per file.
    """
    return lines.dropDuplicates(["file_name", "line_no"]).groupBy("file_name").agg(
        F.min("stage").alias("stage"),
        F.min("modified_at").alias("modified_at"),
        F.sum(F.octet_length("line") + F.lit(1)).cast("long").alias("size_bytes"),
        F.count(F.lit(1)).cast("long").alias("line_count"),
    )


def landing_header_check(lines: DataFrame, expected: str = BRONZE_HEADER) -> DataFrame:
    """Each file's first line as text, checked against the bronze header.

    Reads only line 1 of each file (a filter that reaches the scan).
    """
    first = lines.where(F.col("line_no") == 1).dropDuplicates(["file_name"])
    line = F.col("line")
    has_bom = line.startswith(_BOM)
    crlf = line.endswith("\r")
    no_bom = F.when(has_bom, line.substr(F.lit(2), F.length(line))).otherwise(line)
    header = F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)
    return first.select(
        "file_name",
        header.alias("header"),
        (header == F.lit(expected)).alias("header_ok"),
        has_bom.alias("has_bom"),
        crlf.alias("crlf"),
    )


def _relative_path(spark: SparkSession, root: str) -> Column:
    """The path of the file a row comes from, below a folder; names are as stored, not URL-encoded."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    qualified = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/") + "/"
    # Only the path part counts: the same file system can be written in several ways.
    full = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", r"^[a-zA-Z0-9+.-]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    full = F.regexp_replace(full, "^/+", "/")
    return F.when(full.startswith(qualified), full.substr(F.lit(len(qualified) + 1), F.length(full))).otherwise(full)


def read_landing_lines(spark: SparkSession, path: str, stage: str | None = None, root: str | None = None) -> DataFrame:
    """Read a CSV file, or the files of a landing folder, as (file_name, line_no, line, stage, modified_at).

    With ``root`` subfolders are read too, and ``file_name`` is a file's path below that folder, so files of equal
    names in two subfolders stay apart; a file elsewhere goes by its whole path. Without it, only the folder's own
    files are read, by their bare names.

    The text source splits large files across tasks. Line numbers come from
    each split's start offset and the line's position in the split: a count
    per split, then a running total over the splits of each file (one row
    per split), so no file is read in a single task. Lines end at line
    feeds only; a carriage return stays in the line. The text source drops a
    byte-order mark at the start of a file, so header checks of lines read
    this way report no mark.
    """
    name = F.col("_metadata.file_name") if root is None else _relative_path(spark, root)
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", root is not None).text(path).select(
        name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    ).checkpoint(eager=True)
    per_split = raw.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("file_name", "_split", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return raw.join(offsets, ["file_name", "_split"]).select(
        "file_name",
        (F.col("_off") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("long").alias("line_no"),
        "line",
        F.lit(stage).cast("string").alias("stage"),
        "modified_at",
    )
