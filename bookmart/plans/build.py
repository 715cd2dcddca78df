"""Silver and gold builds that write the warehouse.

Each dimension is written and read back before the bridge and the fact use
it, so surrogate keys are computed exactly once and every later join reads
stored keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bookmart.operators import gold, silver
from bookmart.operators.audit import row_counts
from bookmart.schemas import GOLD_TABLES, RAW_TABLE, SILVER_TABLES
from bookmart.session import side_by_side
from bookmart.sources.store import Warehouse


def silver_build(wh: Warehouse, bronze: DataFrame, labels: DataFrame,
                 hot_key_rows: int | None = 1_000_000) -> dict[str, DataFrame]:
    """Write the four dimensions, then the bridge and the fact; return the stored tables."""
    language, year, book, author = side_by_side(
        wh.spark,
        lambda: wh.replace("dim_language", silver.dim_language(bronze, labels)),
        lambda: wh.replace("dim_publication_year", silver.dim_publication_year(bronze)),
        lambda: wh.replace("dim_book", silver.dim_book(bronze)),
        lambda: wh.replace("dim_author", silver.dim_author(bronze)),
    )
    bridge, fact = side_by_side(
        wh.spark,
        lambda: wh.replace("bridge_book_author", silver.bridge_book_author(bronze, book, author)),
        lambda: wh.replace("fact_book_ratings", silver.fact_book_ratings(bronze, book, language, year, hot_key_rows)),
    )
    return {"dim_language": language, "dim_publication_year": year, "dim_book": book, "dim_author": author,
            "bridge_book_author": bridge, "fact_book_ratings": fact}


def read_silver(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read(t) for t in SILVER_TABLES}


def gold_tables(s: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four gold aggregates as lazy frames over the given silver tables."""
    trends = gold.gold_publication_trends(s["dim_publication_year"], s["fact_book_ratings"])
    return {
        "gold_author_performance": gold.gold_author_performance(
            s["dim_author"], s["bridge_book_author"], s["fact_book_ratings"], s["dim_publication_year"]
        ),
        "gold_language_summary": gold.gold_language_summary(s["dim_language"], s["fact_book_ratings"]),
        "gold_publication_trends": trends,
        "gold_decade_summary": gold.gold_decade_summary(trends),
    }


def gold_refresh(wh: Warehouse) -> dict[str, DataFrame]:
    """Replace the four gold tables whole from stored silver; decades from the new trends."""
    s = read_silver(wh)
    g = gold_tables(s)
    names = ("gold_author_performance", "gold_language_summary", "gold_publication_trends")
    out = dict(zip(names, side_by_side(wh.spark, *[lambda n=n: wh.replace(n, g[n]) for n in names]), strict=True))
    out["gold_decade_summary"] = wh.replace("gold_decade_summary", gold.gold_decade_summary(out["gold_publication_trends"]))
    return out


def warehouse_counts(wh: Warehouse, names: list[str] | None = None) -> DataFrame:
    """Row counts of stored tables, in the order given."""
    names = names or [RAW_TABLE] + SILVER_TABLES + GOLD_TABLES
    return row_counts({n: wh.read(n) for n in names})
