"""Distributed surrogate keys.

Keys are dense BIGINTs ``start + 1 .. start + n``. The rows are first written
to shared storage, so their order is fixed even if an executor is lost and a
task re-runs. Each row then has a file and a position in it, and a small table
of offsets - one row per file - turns that pair into a global index. No step
gathers rows into one partition, and nothing but per-file counts reaches the
driver's plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookmart.session import kept_rows


def max_key(df: DataFrame | None, key: str) -> DataFrame:
    """One-row frame holding the largest existing key (0 when there is none)."""
    if df is None:
        return None
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("_start"))


def with_surrogate_key(df: DataFrame, key: str, existing: DataFrame | None = None) -> DataFrame:
    """Add a distinct non-NULL BIGINT key column (first in the output).

    New keys start after the largest key of ``existing`` (a frame holding
    that key column), so keys already handed out never change.
    """
    cols = df.columns
    fixed = kept_rows(df, "keys")
    tagged = fixed.select(F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_pos"), *cols)
    counts = tagged.groupBy("_file").count()
    # One row per file: a bounded window, independent of the data size.
    offsets = counts.select(
        "_file",
        (F.sum("count").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("count")).alias("_offset"),
    )
    start = F.lit(0).cast("long")
    if existing is not None:
        start = max_key(existing, key).scalar()
    keyed = tagged.join(F.broadcast(offsets), "_file").select(
        (start + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long").alias(key), *cols
    )
    return keyed
