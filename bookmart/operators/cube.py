"""Book counts and mean ratings for every combination of language, decade and author, totals included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookmart.functions import mean_rounded, to_units
from bookmart.operators.joins import broadcast_if_small

AXES = ["language_name", "decade", "author_name"]


def _combined(parts: DataFrame) -> DataFrame:
    """Partial sums per book for each subset of language and decade; a NULL column means all."""
    levels = [F.struct(*[(F.col(c) if kept else F.lit(None).cast("string")).alias(c) for c, kept in zip(AXES, (a, b, True), strict=True)],
                       F.lit(a).alias("by_language"), F.lit(b).alias("by_decade")) for a in (True, False) for b in (True, False)]
    rows = parts.select("book_key", "n", "s", F.explode(F.array(*levels)).alias("level"))
    # A fact without a value takes no part where that value counts.
    return rows.where("(not level.by_language or level.language_name is not null) and (not level.by_decade or level.decade is not null)").groupBy(
        *[F.col(f"level.{c}").alias(c) for c in AXES], "book_key").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))


def analyst_cube(silver: dict[str, DataFrame]) -> DataFrame:
    """(language_name, decade, author_name, total_books, avg_rating) for all eight subsets of the three columns.

    Facts are first summed per book, language and decade, so a book listed many times meets its authors once.
    """
    languages = broadcast_if_small(silver["dim_language"].select("language_key", "language_name"))
    years = broadcast_if_small(silver["dim_publication_year"].select("year_key", "decade"))
    parts = silver["fact_book_ratings"].join(languages, "language_key", "left").join(years, "year_key", "left").groupBy(
        "book_key", "language_name", "decade").agg(F.count("average_rating").alias("n"), F.sum(to_units(F.col("average_rating"))).alias("s"))
    authors = silver["bridge_book_author"].join(silver["dim_author"].select("author_key", "author_name"), "author_key").select("book_key", "author_name")
    every = parts.withColumn("author_name", F.lit(None).cast("string")).unionByName(parts.join(authors, "book_key"))
    return _combined(every).groupBy(*AXES).agg(F.count("*").alias("total_books"), F.sum("n").alias("n"), F.sum("s").alias("s")).select(
        *AXES, "total_books", mean_rounded(F.col("s"), F.col("n")).alias("avg_rating"))
