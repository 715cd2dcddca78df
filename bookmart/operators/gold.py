"""Gold aggregates over the silver star schema.

Rating statistics are computed from exact integer sums of hundredths and
rounded half away from zero (see ``bookmart.functions.numeric``). Facts are
first reduced to one row per book key, which collapses heavily re-listed
books map-side before they meet the bridge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookmart.functions import mean_rounded, round_ratio, stddev_rounded, to_units, units_to_value
from bookmart.operators.joins import broadcast_if_small


def _rating_parts(rating: F.Column):
    u = to_units(rating)
    return [
        F.count(rating).alias("n"),
        F.sum(u).alias("s"),
        F.sum(u * u).alias("ss"),
        F.min(u).alias("lo"),
        F.max(u).alias("hi"),
    ]


def _rating_stats(with_stddev: bool) -> list:
    out = [
        mean_rounded(F.col("s"), F.col("n")).alias("avg_rating"),
        units_to_value(F.col("lo")).alias("min_rating"),
        units_to_value(F.col("hi")).alias("max_rating"),
    ]
    if with_stddev:
        out.append(stddev_rounded(F.col("s"), F.col("ss"), F.col("n")).alias("rating_stddev"))
    return out


def book_rating_parts(fact: DataFrame, dim_year: DataFrame) -> DataFrame:
    """Per book key: rating count, unit sums, min, max and first/last year."""
    years = broadcast_if_small(dim_year.select("year_key", "publication_year"))
    return (
        fact.join(years, "year_key", "left")
        .groupBy("book_key")
        .agg(*_rating_parts(F.col("average_rating")),
             F.min("publication_year").alias("y0"), F.max("publication_year").alias("y1"))
    )


def gold_author_performance(dim_author: DataFrame, bridge: DataFrame, fact: DataFrame,
                            dim_year: DataFrame) -> DataFrame:
    """Per author with a fact: distinct books, rating statistics and career years."""
    per_book = book_rating_parts(fact, dim_year)
    per_author = (
        bridge.join(per_book, "book_key")
        .groupBy("author_key")
        .agg(
            F.count("*").alias("total_books"),
            F.sum("n").alias("n"),
            F.sum("s").alias("s"),
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
            F.min("y0").alias("first_publication_year"),
            F.max("y1").alias("last_publication_year"),
        )
    )
    return per_author.join(dim_author.select("author_key", "author_name"), "author_key").select(
        "author_key",
        "author_name",
        F.col("total_books").cast("long").alias("total_books"),
        mean_rounded(F.col("s"), F.col("n")).alias("avg_rating"),
        units_to_value(F.col("lo")).alias("min_rating"),
        units_to_value(F.col("hi")).alias("max_rating"),
        units_to_value(F.col("hi") - F.col("lo")).alias("rating_range"),
        F.col("first_publication_year").cast("long").alias("first_publication_year"),
        F.col("last_publication_year").cast("long").alias("last_publication_year"),
        (F.col("last_publication_year") - F.col("first_publication_year")).cast("long").alias("career_span_years"),
    )


def _grouped_fact_stats(fact: DataFrame, key: str) -> DataFrame:
    """Per key: distinct books and rating unit sums, via (key, book) partials."""
    per_book = fact.where(F.col(key).isNotNull()).groupBy(key, "book_key").agg(*_rating_parts(F.col("average_rating")))
    return per_book.groupBy(key).agg(
        F.count("*").alias("total_books"),
        F.sum("n").alias("n"),
        F.sum("s").alias("s"),
        F.sum("ss").alias("ss"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )


def gold_language_summary(dim_language: DataFrame, fact: DataFrame) -> DataFrame:
    """Per language with a fact: books, rating statistics and distance from the overall mean.

    The overall mean covers every rated fact, including facts with no
    language, and is a scalar subquery. The distance is the exact difference
    of the two rational means, rounded once.
    """
    u = to_units(F.col("average_rating"))
    overall = fact.agg(F.sum(u).alias("S"), F.count("average_rating").alias("N"))
    big_s = overall.select("S").scalar()
    big_n = overall.select("N").scalar()
    stats = _grouped_fact_stats(fact, "language_key")
    dec = "decimal(38,0)"
    diff_num = F.col("s").cast(dec) * big_n.cast(dec) - big_s.cast(dec) * F.col("n").cast(dec)
    diff_den = F.col("n").cast(dec) * big_n.cast(dec) * F.lit(1).cast(dec)
    vs_overall = F.when(F.col("n") > 0, round_ratio(diff_num, diff_den) / F.lit(100.0))
    dims = broadcast_if_small(dim_language.select("language_key", "language_code", "language_name"))
    return stats.join(dims, "language_key").select(
        "language_key",
        "language_code",
        "language_name",
        F.col("total_books").cast("long").alias("total_books"),
        *_rating_stats(True),
        vs_overall.alias("rating_vs_overall_avg"),
    )


def gold_publication_trends(dim_year: DataFrame, fact: DataFrame) -> DataFrame:
    """Per year with a fact: books and rating statistics; undated facts drop out."""
    stats = _grouped_fact_stats(fact, "year_key")
    dims = broadcast_if_small(dim_year.select("year_key", "publication_year", "decade", "century"))
    return stats.join(dims, "year_key").select(
        "year_key",
        "publication_year",
        "decade",
        "century",
        F.col("total_books").cast("long").alias("total_books"),
        *_rating_stats(True),
    )


def decade_rollup(trends: DataFrame) -> DataFrame:
    """Per (decade, century): summed books, equal-weight mean of yearly means, extremes, earliest year."""
    return trends.groupBy("decade", "century").agg(
        F.sum("total_books").cast("long").alias("total_books"),
        F.sum(to_units(F.col("avg_rating"))).alias("s"),
        F.count("avg_rating").alias("n"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
        F.min("publication_year").alias("first_year"),
    )


def gold_decade_summary(trends: DataFrame) -> DataFrame:
    """Decade summary from the yearly trends; a mean of rounded yearly means, as stored."""
    r = decade_rollup(trends)
    return r.select(
        "decade",
        "century",
        "total_books",
        mean_rounded(F.col("s"), F.col("n")).alias("avg_rating"),
        "min_rating",
        "max_rating",
    )
