"""Reports over the gold tables and the business questions over silver.

Sorted reports that keep only k rows are planned as a top-k
(TakeOrderedAndProject), never as a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookmart.functions import mean_rounded, to_units
from bookmart.operators.gold import decade_rollup
from bookmart.operators.joins import broadcast_if_small


def top_authors(author_perf: DataFrame, min_books: int = 3, k: int = 10) -> DataFrame:
    """The k best-rated authors with at least min_books books; ties by name."""
    return (
        author_perf.where(F.col("total_books") >= min_books)
        .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("author_name").asc())
        .limit(k)
        .select("author_name", "total_books", "avg_rating", "career_span_years")
    )


def language_comparison(language_summary: DataFrame) -> DataFrame:
    """Every language with its books, mean rating and distance from the overall mean, most books first."""
    return language_summary.select(
        "language_code", "language_name", "total_books", "avg_rating", "rating_vs_overall_avg"
    ).orderBy(F.col("total_books").desc(), F.col("language_code").asc())


def best_decades(trends: DataFrame, k: int = 10) -> DataFrame:
    """The k decades with the best (equal-weight) mean rating; ties by earliest year.

    Reads the yearly trends so the earliest year of each decade, which the
    stored decade table does not keep, can break ties.
    """
    r = decade_rollup(trends).select(
        "decade", "century", "total_books", mean_rounded(F.col("s"), F.col("n")).alias("avg_rating"), "first_year"
    )
    return (
        r.orderBy(F.col("avg_rating").desc_nulls_last(), F.col("first_year").asc(), "decade", "century")
        .limit(k)
        .select("decade", "century", "total_books", "avg_rating")
    )


def rating_by_language(fact: DataFrame, dim_language: DataFrame) -> DataFrame:
    """Mean fact rating per language name (codes sharing a name pooled)."""
    per_key = fact.where(F.col("language_key").isNotNull()).groupBy("language_key").agg(
        F.sum(to_units(F.col("average_rating"))).alias("s"), F.count("average_rating").alias("n")
    )
    dims = broadcast_if_small(dim_language.select("language_key", "language_name"))
    return (
        per_key.join(dims, "language_key")
        .groupBy("language_name")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        .select("language_name", mean_rounded(F.col("s"), F.col("n")).alias("avg_rating"))
    )


def highest_rated_decade(fact: DataFrame, dim_year: DataFrame) -> DataFrame:
    """The decade whose facts have the highest mean rating (weighted by fact); ties to the earliest."""
    per_year = fact.where(F.col("year_key").isNotNull()).groupBy("year_key").agg(
        F.sum(to_units(F.col("average_rating"))).alias("s"), F.count("average_rating").alias("n")
    )
    dims = broadcast_if_small(dim_year.select("year_key", "publication_year", "decade"))
    per_decade = (
        per_year.join(dims, "year_key")
        .groupBy("decade")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"), F.min("publication_year").alias("first_year"))
        .where(F.col("n") > 0)
    )
    # Compare the unrounded means s/n as decimals with 18 fractional digits,
    # then break ties by the decade's earliest year.
    exact_mean = F.col("s").cast("decimal(38,18)") / F.col("n").cast("decimal(20,0)")
    return (
        per_decade.orderBy(exact_mean.desc(), F.col("first_year").asc())
        .limit(1)
        .select("decade", mean_rounded(F.col("s"), F.col("n")).alias("avg_rating"))
    )


def books_per_author(bridge: DataFrame, dim_author: DataFrame) -> DataFrame:
    """Distinct book keys linked to each author through the bridge."""
    counts = bridge.groupBy("author_key").agg(F.count_distinct("book_key").alias("total_books"))
    return counts.join(dim_author.select("author_key", "author_name"), "author_key").select(
        "author_name", F.col("total_books").cast("long").alias("total_books")
    )
