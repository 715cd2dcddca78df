"""Load audits: row counts, snapshots, previews, spot checks and key integrity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named frame, repeated rows counted."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def snapshot(status: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts labelled with a load status such as BEFORE LOAD or AFTER LOAD."""
    return row_counts(tables).select(F.lit(status).alias("status"), "table_name", "row_count")


def table_preview(tables: dict[str, DataFrame], n: int = 10, n_books: int = 5) -> DataFrame:
    """A few rows of each table as JSON objects; years newest first.

    Each preview is a small limit (top-k for the year dimension), so no
    table is scanned beyond what its limit needs.
    """
    parts = []
    for name, df in tables.items():
        if name == "dim_publication_year":
            rows = df.orderBy(F.col("publication_year").desc()).limit(n)
        else:
            rows = df.limit(n_books if name == "dim_book" else n)
        as_json = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
        parts.append(rows.select(F.lit(name).alias("table_name"), as_json.alias("row_json")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_members(df: DataFrame, column: str, values: DataFrame | list) -> DataFrame:
    """Rows of df whose column value is one of `values` (a list or a one-column frame)."""
    if isinstance(values, list):
        return df.where(F.col(column).isin(values))
    keys = values.select(F.col(values.columns[0]).alias(column)).distinct()
    return df.join(keys, column, "left_semi").select(*df.columns)


def key_integrity(silver: dict[str, DataFrame]) -> DataFrame:
    """Violations of the five primary keys and five foreign keys of the star schema.

    A primary-key violation is a row whose key is NULL or shared; a
    foreign-key violation is a non-NULL value with no dimension row. All
    checks are aggregations or anti-joins, so they scale with the tables.
    """
    pks = [
        ("dim_language", "language_key"),
        ("dim_publication_year", "year_key"),
        ("dim_book", "book_key"),
        ("dim_author", "author_key"),
        ("fact_book_ratings", "fact_key"),
    ]
    fks = [
        ("bridge_book_author", "book_key", "dim_book"),
        ("bridge_book_author", "author_key", "dim_author"),
        ("fact_book_ratings", "book_key", "dim_book"),
        ("fact_book_ratings", "language_key", "dim_language"),
        ("fact_book_ratings", "year_key", "dim_publication_year"),
    ]
    parts = []
    for table, key in pks:
        df = silver[table]
        nulls = df.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("v"))
        dup = (
            df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
            .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("v"))
        )
        total = nulls.unionByName(dup).agg(F.sum("v").cast("long").alias("violations"))
        parts.append(total.select(F.lit(f"pk:{table}").alias("check_name"), "violations"))
    for table, key, dim in fks:
        child = silver[table].where(F.col(key).isNotNull()).select(key)
        parent = silver[dim].select(key)
        orphans = child.join(parent, key, "left_anti").agg(F.count(F.lit(1)).cast("long").alias("violations"))
        parts.append(orphans.select(F.lit(f"fk:{table}.{key}").alias("check_name"), "violations"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def gold_members(gold: dict[str, DataFrame]) -> DataFrame:
    """(table_name, member, total_books, avg_rating, details) per row of the four gold tables.

    ``details`` is the whole row as JSON but for surrogate keys, which differ between equal warehouses.
    """
    names = {"gold_author_performance": F.col("author_name"), "gold_language_summary": F.col("language_code"),
             "gold_publication_trends": F.col("publication_year").cast("string"), "gold_decade_summary": F.concat_ws(" ", "decade", "century")}

    def members(table: str) -> DataFrame:
        rows = gold[table]
        values = [c for c in rows.columns if not c.endswith("_key")]
        return rows.select(F.lit(table).alias("table_name"), names[table].alias("member"), "total_books", "avg_rating", F.to_json(F.struct(*values)).alias("details"))

    return reduce(DataFrame.unionByName, [members(t) for t in names])


def gold_differences(kept: dict[str, DataFrame], rebuilt: dict[str, DataFrame]) -> DataFrame:
    """Members of two sets of gold tables that are not the same in both, with each side's book count and mean rating.

    A member is 'missing' if only the rebuilt tables have it, 'extra' if only the kept ones have it, else 'changed'.
    """
    def side(gold: dict[str, DataFrame], name: str) -> DataFrame:
        return gold_members(gold).select("table_name", "member", F.struct("details", "total_books", "avg_rating").alias(name))

    both = side(kept, "kept").join(side(rebuilt, "rebuilt"), ["table_name", "member"], "full").where("not (kept.details <=> rebuilt.details)")
    difference = F.when(F.col("kept").isNull(), "missing").when(F.col("rebuilt").isNull(), "extra").otherwise("changed")
    return both.select("table_name", "member", difference.alias("difference"), F.col("kept.total_books").alias("kept_books"), F.col("rebuilt.total_books").alias("rebuilt_books"),
                       F.col("kept.avg_rating").alias("kept_avg_rating"), F.col("rebuilt.avg_rating").alias("rebuilt_avg_rating"))
