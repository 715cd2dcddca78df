"""Tolerant parsing of staged CSV files given as physical lines.

Input: a frame of lines ``(file_name, line_no, line)``; a file is its lines in
``line_no`` order, each followed by a line feed. The format: one header
record, comma delimiter, fields optionally enclosed in double quotes with a
doubled quote inside, no escape character (a backslash is literal), and the
field values '', 'NULL' and 'null' meaning NULL. A quoted field may span
lines.

How records are found without reading a file in one task:

1. Each line's quote count is summed over the earlier lines of its file
   (a running sum). A line starts a record exactly when that sum is even,
   because the line feed before it then lies outside quotes.
2. The running sum is computed in two levels: within blocks of
   ``block_lines`` consecutive lines (a bounded window), plus the summed
   totals of the earlier blocks (one row per block). A file holding a third
   of all lines still spreads over many tasks.
3. The first line of each record is a running maximum computed the same way,
   and lines are grouped by it: a group is one record, so it is as large as
   the record and no larger.

Fields are then split by a possessive regular expression that steps over
quoted segments, so commas and line feeds inside quotes stay in the field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookmart.schemas import BRONZE_COLUMNS

BLOCK_LINES = 1 << 16
NULL_TOKENS = ["", "NULL", "null"]

# One field per match, each preceded by the comma that opens it (a comma is
# prepended to the record). Quoted segments may hold commas and line feeds.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+")*+)'
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

_INT_COLUMNS = ("row_index", "book_id")
_NUM_COLUMNS = ("original_publication_year", "average_rating")
_BOM = "﻿"


def _running(df: DataFrame, value: str, out: str, agg: str, inclusive: bool, block_lines: int,
             file_min: str | None = None) -> DataFrame:
    """Per file, a running sum or max of `value` over lines in line order.

    Two levels: a window over each block of consecutive lines, then the
    combined totals of all earlier blocks of the file. With ``file_min`` the
    file-wide minimum of that column is added too, from the same block table.
    """
    fn = F.sum if agg == "sum" else F.max
    end = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy("file_name", "_blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, end)
    local = df.withColumn("_local", fn(value).over(w_local))
    aggs = [fn(value).alias("_tot")] + ([F.min(file_min).alias("_bmin")] if file_min else [])
    totals = df.groupBy("file_name", "_blk").agg(*aggs)
    w_blocks = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    cols = ["file_name", "_blk", fn("_tot").over(w_blocks).alias("_before")]
    if file_min:
        cols.append(F.min("_bmin").over(Window.partitionBy("file_name")).alias(f"{file_min}_file"))
    before = totals.select(*cols)
    joined = local.join(before, ["file_name", "_blk"], "left")
    if agg == "sum":
        combined = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        combined = F.greatest(F.col("_before"), F.col("_local"))
    return joined.withColumn(out, combined).drop("_local", "_before")


def staged_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every non-empty record: (file_name, line_no of its first line, record, is_header).

    ``record`` is the raw text: its lines joined by line feeds, without the
    final carriage return and without a leading byte-order mark. Copies of a
    (file_name, line_no) line are read once. The header is the first
    non-empty record; its line comes from the per-block table of the second
    running pass, so finding it needs no extra pass over the records.
    """
    block = F.call_function("div", F.col("line_no"), F.lit(block_lines)).alias("_blk")
    # Dealt out by block once: copies, both running passes and their totals all work on the same blocks.
    base = lines.select("file_name", "line_no", "line", block).repartition("file_name", "_blk").dropDuplicates(
        ["file_name", "_blk", "line_no"])
    first = F.col("line_no") == F.lit(1)
    text = F.when(first & F.col("line").startswith(_BOM), F.col("line").substr(F.lit(2), F.length("line"))).otherwise(
        F.col("line")
    )
    base = base.select(
        "file_name",
        "line_no",
        text.alias("line"),
        (F.length("line") - F.length(F.regexp_replace("line", '"', ""))).cast("long").alias("_q"),
        "_blk",
    )
    with_q = _running(base, "_q", "_q_before", "sum", inclusive=False, block_lines=block_lines)
    starts_ = F.pmod(F.col("_q_before"), F.lit(2)) == 0
    ends_ = F.pmod(F.col("_q_before") + F.col("_q"), F.lit(2)) == 0
    empty = starts_ & ends_ & F.col("line").isin("", "\r")
    marked = _running(
        with_q.select(
            "file_name", "line_no", "line", "_blk",
            F.when(starts_, F.col("line_no")).alias("_start_line"),
            F.when(starts_ & ~empty, F.col("line_no")).alias("_cand"),
        ),
        "_start_line", "_rec", "max", inclusive=True, block_lines=block_lines, file_min="_cand",
    )
    records = (
        marked.groupBy("file_name", F.col("_rec").alias("rec_line"), F.col("_cand_file").alias("_hdr"))
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
        .select("file_name", "rec_line", "_hdr",
                F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("record"))
    )
    cr = F.col("record").endswith("\r")
    return records.select(
        "file_name",
        F.col("rec_line").alias("line_no"),
        F.when(cr, F.col("record").substr(F.lit(1), F.length("record") - 1)).otherwise(F.col("record")).alias("record"),
        (F.col("rec_line") == F.col("_hdr")).alias("is_header"),
    ).where(F.col("record") != F.lit(""))


def _unquote(f: Column) -> Column:
    """A field that starts with a quote loses its quotes; of a doubled quote inside, one stays."""
    return F.when(f.startswith('"'), F.regexp_replace(f.substr(F.lit(2), F.length(f)), '"("?)', "$1")).otherwise(f)


def split_fields(record: Column) -> Column:
    """Array of field texts with enclosing quotes removed and null tokens as NULL.

    NULL when the record cannot be split (an unbalanced quote).
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    consumed = F.aggregate(raw, F.lit(0), lambda acc, x: acc + F.length(x) + 1)
    values = F.transform(raw, lambda f: _unquote(f))
    values = F.transform(values, lambda v: F.when(~v.isin(NULL_TOKENS), v))
    return F.when(consumed == F.length(record) + 1, values)


def parsed_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Data records (header excluded) with their field array and number of fields."""
    recs = staged_records(lines, block_lines).where(~F.col("is_header"))
    return recs.select(
        "file_name", "line_no", "record", split_fields(F.col("record")).alias("fields")
    ).withColumn("n_fields", F.coalesce(F.size("fields"), F.lit(-1)))


def _text_fields() -> list[Column]:
    return [F.get(F.col("fields"), i).alias(c) for i, c in enumerate(BRONZE_COLUMNS)]


def null_token_fields(parsed: DataFrame) -> DataFrame:
    """Records with exactly nine fields as nine nullable strings (csv_null_tokens)."""
    return parsed.where(F.col("n_fields") == 9).select("file_name", "line_no", *_text_fields())


def _valid_int(c: Column) -> Column:
    return c.isNull() | (c.rlike(INTEGER_PATTERN) & c.try_cast("long").isNotNull())


def _valid_num(c: Column) -> Column:
    return c.isNull() | (c.rlike(DECIMAL_PATTERN) & c.try_cast("double").isNotNull())


def classified(parsed: DataFrame) -> DataFrame:
    """Every data record with the nine text fields and its reason ('' when accepted)."""
    texts = parsed.select("file_name", "line_no", "record", "n_fields", *_text_fields())
    ok_values = F.lit(True)
    for c in _INT_COLUMNS:
        ok_values = ok_values & _valid_int(F.col(c))
    for c in _NUM_COLUMNS:
        ok_values = ok_values & _valid_num(F.col(c))
    reason = F.when(F.col("n_fields") != 9, F.lit("field_count")).when(~ok_values, F.lit("bad_value")).otherwise(F.lit(""))
    return texts.withColumn("reason", reason)


def typed(accepted: DataFrame) -> DataFrame:
    """The nine bronze columns typed as declared."""
    casts = []
    for c in BRONZE_COLUMNS:
        if c in _INT_COLUMNS:
            casts.append(F.col(c).try_cast("long").alias(c))
        elif c in _NUM_COLUMNS:
            casts.append(F.col(c).try_cast("double").alias(c))
        else:
            casts.append(F.col(c))
    return accepted.select("file_name", "line_no", *casts)


def csv_ingest(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Accepted records: file_name, line_no and the nine typed bronze columns."""
    c = classified(parsed_records(lines, block_lines))
    return typed(c.where(F.col("reason") == ""))


def csv_rejects(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Rejected records with file, first line, raw text and reason."""
    c = classified(parsed_records(lines, block_lines))
    return c.where(F.col("reason") != "").select("file_name", "line_no", "record", "reason")


def load_file_results(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Per file: records parsed, loaded and rejected, first rejected line and load status."""
    return file_results(classified(parsed_records(lines, block_lines)), lines.select("file_name").distinct())


def file_results(c: DataFrame, files: DataFrame) -> DataFrame:
    """Per-file outcome from classified records; files without records are LOAD_FAILED."""
    per_file = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_parsed"),
        F.count(F.when(F.col("reason") == "", 1)).alias("rows_loaded"),
        F.min(F.when(F.col("reason") != "", F.col("line_no"))).alias("first_error_line"),
    )
    out = files.join(per_file, "file_name", "left").select(
        "file_name",
        F.coalesce("rows_parsed", F.lit(0)).cast("long").alias("rows_parsed"),
        F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        "first_error_line",
    )
    out = out.withColumn("errors_seen", (F.col("rows_parsed") - F.col("rows_loaded")).cast("long"))
    status = (
        F.when(F.col("rows_loaded") == 0, F.lit("LOAD_FAILED"))
        .when(F.col("errors_seen") == 0, F.lit("LOADED"))
        .otherwise(F.lit("PARTIALLY_LOADED"))
    )
    return out.select(
        "file_name", status.alias("status"), "rows_parsed", "rows_loaded", "errors_seen",
        F.col("first_error_line").cast("long").alias("first_error_line"),
    )
