"""One identity per author: spellings that differ only in case or white space are the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spellings(authors: Column) -> Column:
    """The names of a comma-separated list, white space normalised; a piece 'Jr.' belongs to the name before it."""
    pieces = F.transform(F.split(authors, ","), lambda p: F.trim(F.regexp_replace(p, r"\p{IsWhite_Space}+", " ")))

    def add(names: Column, piece: Column) -> Column:
        joined = F.concat(F.slice(names, F.lit(1), F.size(names) - 1), F.array(F.concat(F.try_element_at(names, F.lit(-1)), F.lit(", "), piece)))
        return F.when((F.lower(piece) == "jr.") & (F.size(names) > 0), joined).otherwise(F.concat(names, F.array(piece)))

    return F.aggregate(F.filter(pieces, lambda p: p != ""), F.array().cast("array<string>"), add)


def author_spellings(bronze: DataFrame) -> DataFrame:
    """(spelling, author_name, identity, books): every spelling with the name its author goes by.

    That name is the spelling with the most books; of several the first in code-point order. ``identity`` is the
    upper-case form that an author's spellings share, and ``books`` counts the ids under one spelling.
    """
    pairs = bronze.select("book_id", F.explode(F.array_distinct(spellings(F.col("authors")))).alias("spelling")).distinct()
    counted = pairs.groupBy("spelling").agg(F.count("book_id").alias("books")).withColumn("identity", F.upper("spelling"))
    best = counted.groupBy("identity").agg(F.min(F.struct((-F.col("books")).alias("order"), "spelling"))["spelling"].alias("author_name"))
    return counted.join(best, "identity").select("spelling", "author_name", "identity", "books")


def author_identities(bronze: DataFrame, mapping: DataFrame) -> DataFrame:
    """(author_name, spellings, books) per author; ``books`` are the distinct ids under any of the spellings.

    ``mapping`` is the result of ``author_spellings``. Identities are derived from the names themselves, so a
    frequent author needs no join: ids are made distinct before they meet the small table of identities.
    """
    books = bronze.where("book_id is not null").select("book_id", F.explode(F.array_distinct(F.transform(
        spellings(F.col("authors")), lambda s: F.upper(s)))).alias("identity")).distinct().groupBy("identity").agg(F.count("*").alias("books"))
    names = mapping.groupBy("identity", "author_name").agg(F.count("*").alias("spellings"))
    return names.join(books, "identity", "left").select("author_name", "spellings", F.coalesce("books", F.lit(0)).cast("long").alias("books"))
