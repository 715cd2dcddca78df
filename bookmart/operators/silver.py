"""Silver star schema: four dimensions, the book-author bridge and the rating fact.

Every ``*_members`` function returns the distinct natural rows of a
dimension without keys; the ``dim_*`` functions add surrogate keys.
Dimensions are meant to be written and read back before the bridge and the
fact use them, so keys are computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookmart.functions import (
    author_names,
    century_label,
    century_label_short,
    decade_label,
    language_name_short,
    whole_year,
)
from bookmart.operators.joins import broadcast_if_small, skew_aware_join
from bookmart.operators.keys import with_surrogate_key


def language_members(bronze: DataFrame, labels: DataFrame, short_names: bool = False) -> DataFrame:
    """Distinct non-NULL codes (exact strings) with their display name.

    Full rule: the name from the label table, else the code itself. Short
    rule (used by the incremental step): only eng, spa and jpn are named.
    """
    codes = bronze.where(F.col("language_code").isNotNull()).select("language_code").distinct()
    if short_names:
        return codes.select("language_code", language_name_short(F.col("language_code")).alias("language_name"))
    names = labels.groupBy("language_code").agg(F.min("language_name").alias("label"))
    return codes.join(broadcast_if_small(names), "language_code", "left").select(
        "language_code", F.coalesce("label", "language_code").alias("language_name")
    )


def year_members(bronze: DataFrame, short_century: bool = False) -> DataFrame:
    """Distinct whole years (rounded half away from zero) with decade and century labels."""
    years = (
        bronze.select(whole_year(F.col("original_publication_year")).alias("publication_year"))
        .where(F.col("publication_year").isNotNull())
        .distinct()
    )
    y = F.col("publication_year")
    century = century_label_short(y) if short_century else century_label(y)
    return years.select("publication_year", decade_label(y).alias("decade"), century.alias("century"))


def book_members(bronze: DataFrame) -> DataFrame:
    """Distinct (book_id, title, image_url, description) tuples, NULLs included."""
    return bronze.select("book_id", "title", "image_url", "description").distinct()


def author_pairs(bronze: DataFrame) -> DataFrame:
    """Distinct (book_id, author_name) pairs of rows with a book id.

    The per-row name list is deduplicated before exploding, and the pairs
    are made distinct with a map-side partial aggregation, so a book that is
    re-listed many times collapses to its few names before any join.
    """
    return (
        bronze.where(F.col("book_id").isNotNull())
        .select("book_id", F.explode(author_names(F.col("authors"))).alias("author_name"))
        .distinct()
    )


def author_members(bronze: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty author names split from the comma lists."""
    return bronze.select(F.explode(author_names(F.col("authors"))).alias("author_name")).distinct()


def dim_language(bronze: DataFrame, labels: DataFrame) -> DataFrame:
    return with_surrogate_key(language_members(bronze, labels), "language_key")


def dim_publication_year(bronze: DataFrame) -> DataFrame:
    return with_surrogate_key(year_members(bronze), "year_key")


def dim_book(bronze: DataFrame) -> DataFrame:
    return with_surrogate_key(book_members(bronze), "book_key")


def dim_author(bronze: DataFrame) -> DataFrame:
    return with_surrogate_key(author_members(bronze), "author_key")


def bridge_pairs(pairs: DataFrame, dim_book: DataFrame, dim_author: DataFrame) -> DataFrame:
    """Key pairs for (book_id, author_name) pairs: every tuple of an id links to every name of that id.

    (book_id, name) pairs are distinct and a book_key belongs to one id, so the
    result has no repeated pair and needs no further distinct.
    """
    books = dim_book.select("book_key", "book_id").where(F.col("book_id").isNotNull())
    authors = dim_author.select("author_key", "author_name")
    return pairs.join(books, "book_id").join(authors, "author_name").select("book_key", "author_key")


def bridge_book_author(bronze: DataFrame, dim_book: DataFrame, dim_author: DataFrame) -> DataFrame:
    """Bridge of every book row to each author named by any bronze row of its id."""
    return bridge_pairs(author_pairs(bronze), dim_book, dim_author)


def fact_members(bronze: DataFrame, dim_book: DataFrame, dim_language: DataFrame, dim_year: DataFrame,
                 hot_key_rows: int | None = 1_000_000) -> DataFrame:
    """One row per bronze row with an id and per dim_book row of that id; no deduplication.

    The book join splits off ids carrying more than ``hot_key_rows`` bronze
    rows and joins them map-side against a broadcast of their few book rows.
    Language and year dimensions are broadcast after a size check.
    """
    rows = bronze.where(F.col("book_id").isNotNull()).select(
        "book_id",
        "language_code",
        whole_year(F.col("original_publication_year")).alias("publication_year"),
        "average_rating",
    )
    books = dim_book.select("book_id", "book_key").where(F.col("book_id").isNotNull())
    langs = broadcast_if_small(dim_language.select("language_code", "language_key"))
    years = broadcast_if_small(dim_year.select("publication_year", "year_key"))
    return (
        skew_aware_join(rows, books, "book_id", hot_key_rows)
        .join(langs, "language_code", "left")
        .join(years, "publication_year", "left")
        .select("book_key", "language_key", "year_key", "average_rating")
    )


def fact_book_ratings(bronze: DataFrame, dim_book: DataFrame, dim_language: DataFrame, dim_year: DataFrame,
                      hot_key_rows: int | None = 1_000_000) -> DataFrame:
    return with_surrogate_key(fact_members(bronze, dim_book, dim_language, dim_year, hot_key_rows), "fact_key")
