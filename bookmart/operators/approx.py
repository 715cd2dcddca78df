"""Approximate distinct book counts with HyperLogLog sketches.

Sketches merge map-side, so no exact per-group distinct set is ever built;
the relative standard deviation is a parameter (1% by default). Authors are
many and mostly have few books, so their sketches are of the kind that starts
as a short list and takes its full size only when needed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookmart.operators.joins import broadcast_if_small

DEFAULT_RSD = 0.01


def approx_author_book_counts(bridge: DataFrame, fact: DataFrame, dim_author: DataFrame,
                              rsd: float = DEFAULT_RSD) -> DataFrame:
    """Per author with a fact: approximate number of distinct book keys that have a fact."""
    linked = bridge.join(fact.select("book_key"), "book_key", "left_semi")
    buckets = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    counts = linked.groupBy("author_key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("book_key", buckets)).alias("approx_books"))
    return counts.join(dim_author.select("author_key", "author_name"), "author_key").select(
        "author_name", F.greatest(F.col("approx_books"), F.lit(1)).cast("long").alias("approx_books")
    )


def approx_language_book_counts(fact: DataFrame, dim_language: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Per language with a fact: approximate distinct books and the mean rating."""
    per = fact.where(F.col("language_key").isNotNull()).groupBy("language_key").agg(
        F.approx_count_distinct("book_key", rsd).alias("approx_books"),
        F.avg("average_rating").alias("approx_avg_rating"),
    )
    dims = broadcast_if_small(dim_language.select("language_key", "language_code", "language_name"))
    return per.join(dims, "language_key").select(
        "language_code", "language_name",
        F.greatest(F.col("approx_books"), F.lit(1)).cast("long").alias("approx_books"), "approx_avg_rating",
    )
