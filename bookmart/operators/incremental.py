"""Insert-only maintenance of the silver star schema from a slice of new ids.

Each step returns only the rows to insert. Membership tests are anti-joins
(planned as LeftAnti), so replaying a step after its insert returns nothing,
and new keys start above the largest existing key, so stored keys never
change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookmart.operators import silver
from bookmart.operators.keys import with_surrogate_key
from bookmart.schemas import BRONZE_COLUMNS, NEW_ID_THRESHOLD


def incr_slice(bronze: DataFrame, min_book_id: int | None = NEW_ID_THRESHOLD) -> DataFrame:
    """Bronze rows with book_id >= min_book_id (inclusive), repeats kept.

    With min_book_id None every row with an id is in the slice and the
    anti-joins alone decide what is new. The filter reaches the parquet scan.
    """
    rows = bronze.select(*BRONZE_COLUMNS)
    if min_book_id is None:
        return rows.where(F.col("book_id").isNotNull())
    return rows.where(F.col("book_id") >= F.lit(min_book_id))


def incr_dim_language(slice_: DataFrame, dim_language: DataFrame, labels: DataFrame | None = None,
                      short_names: bool = True) -> DataFrame:
    """Unseen language codes of the slice; named by the short rule unless labels are given and short_names is off."""
    members = silver.language_members(slice_, labels, short_names=short_names or labels is None)
    new = members.join(dim_language.select("language_code"), "language_code", "left_anti")
    return with_surrogate_key(new, "language_key", dim_language)


def incr_dim_publication_year(slice_: DataFrame, dim_year: DataFrame, short_century: bool = True) -> DataFrame:
    """Unseen whole years of the slice; century by the two-value rule unless short_century is off."""
    new = silver.year_members(slice_, short_century=short_century).join(
        dim_year.select("publication_year"), "publication_year", "left_anti"
    )
    return with_surrogate_key(new, "year_key", dim_year)


def incr_dim_book(slice_: DataFrame, dim_book: DataFrame) -> DataFrame:
    """Distinct slice tuples whose book_id has no dim_book row yet; edits of known ids are ignored."""
    known = dim_book.where(F.col("book_id").isNotNull()).select("book_id").distinct()
    new = silver.book_members(slice_).join(known, "book_id", "left_anti")
    return with_surrogate_key(new, "book_key", dim_book)


def incr_dim_author(slice_: DataFrame, dim_author: DataFrame) -> DataFrame:
    """Unseen trimmed author names of the slice."""
    new = silver.author_members(slice_).join(dim_author.select("author_name"), "author_name", "left_anti")
    return with_surrogate_key(new, "author_key", dim_author)


def incr_bridge_book_author(slice_: DataFrame, dim_book: DataFrame, dim_author: DataFrame,
                            bridge: DataFrame) -> DataFrame:
    """Slice book-author pairs, keyed through the updated dimensions, not yet in the bridge."""
    pairs = silver.bridge_book_author(slice_, dim_book, dim_author)
    return pairs.join(bridge.select("book_key", "author_key"), ["book_key", "author_key"], "left_anti")


def incr_fact_book_ratings(slice_: DataFrame, dim_book: DataFrame, dim_language: DataFrame, dim_year: DataFrame,
                           fact: DataFrame, hot_key_rows: int | None = 1_000_000) -> DataFrame:
    """Facts of slice rows whose book_key has no fact yet; changed ratings of rated books are ignored."""
    rows = silver.fact_members(slice_, dim_book, dim_language, dim_year, hot_key_rows)
    new = rows.join(fact.select("book_key").distinct(), "book_key", "left_anti")
    return with_surrogate_key(new, "fact_key", fact)
