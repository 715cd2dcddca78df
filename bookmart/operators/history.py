"""The history of every book: one dated version per change of its details.

A state is what one source says of a book at one time: the catalogue before any drop (undated), then each upload
time at which drops name the book. A state equal to the one before it is no change. Each stored version remembers the
latest record that confirmed it (``seen``), so later drops extend the history without the earlier files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookmart.schemas import BRONZE_COLUMNS

DETAILS = BRONZE_COLUMNS[2:]
HISTORY_COLUMNS = ["book_id", "version", *DETAILS, "valid_from", "valid_to"]


def _details() -> Column:
    return F.struct(*DETAILS).alias("details")


def _source(at: Column, file_name: Column, line_no: Column) -> Column:
    """When and where a state was read; undated states sort first."""
    return F.struct(at.cast("timestamp").alias("at"), file_name.cast("string").alias("file_name"), line_no.cast("long").alias("line_no"))


def catalogue_states(book_records: DataFrame) -> DataFrame:
    """(book_id, source, details): per id the record of highest row_index; of equal ones the greatest details."""
    latest = F.max(F.struct("row_index", _details()))["details"]
    nothing = F.lit(None)
    return book_records.where("book_id is not null").groupBy("book_id").agg(latest.alias("details")).select(
        "book_id", _source(nothing, nothing, nothing).alias("source"), "details")


def drop_states(accepted: DataFrame, uploads: DataFrame) -> DataFrame:
    """The same for accepted drop records: per id and upload time the last record by file and line.

    ``uploads`` has one (file_name, modified_at) per file.
    """
    dated = accepted.where("book_id is not null").join(uploads, "file_name")
    source = _source(F.col("modified_at"), F.col("file_name"), F.col("line_no"))
    last = F.max(F.struct(source.alias("source"), _details())).alias("last")
    return dated.groupBy("book_id", "modified_at").agg(last).select("book_id", "last.source", "last.details")


def versions(states: DataFrame) -> DataFrame:
    """Numbered versions from states, with ``source`` and ``seen``; several states of one time count as the last of them."""
    per_time = states.groupBy("book_id", F.col("source.at").alias("at")).agg(F.max(F.struct("source", "details")).alias("last"))
    by_time = Window.partitionBy("book_id").orderBy(F.col("at").asc_nulls_first())
    marked = per_time.select("book_id", "at", "last.source", "last.details", F.lag("last.details").over(by_time).alias("before"))
    changed = marked.withColumn("version", F.sum((F.col("before").isNull() | ~F.col("details").eqNullSafe(F.col("before"))).cast("long")).over(by_time))
    grouped = changed.groupBy("book_id", "version").agg(F.min(F.struct("source", "details")).alias("first"), F.max("source").alias("seen"))
    next_from = F.lead("first.source.at").over(Window.partitionBy("book_id").orderBy("version"))
    return grouped.select("book_id", "version", "first.details.*", F.col("first.source.at").alias("valid_from"), next_from.alias("valid_to"), "first.source", "seen")


def extended(history: DataFrame, states: DataFrame) -> DataFrame:
    """The stored history with newer states: only the ids that they name are worked out again."""
    touched = states.select("book_id").distinct()
    known = history.join(touched, "book_id", "left_semi")
    known = known.select("book_id", F.explode(F.array("source", "seen")).alias("source"), _details())
    return history.join(touched, "book_id", "left_anti").unionByName(versions(known.unionByName(states)))


def current_books(history: DataFrame) -> DataFrame:
    """One bronze row per book: its current version. Row numbers belong to single files, so there is none."""
    return history.where("valid_to is null").select(F.lit(None).cast("long").alias("row_index"), "book_id", *DETAILS)
