"""Declared schemas and table names of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

BRONZE_COLUMNS = [
    "row_index",
    "book_id",
    "authors",
    "original_publication_year",
    "title",
    "language_code",
    "average_rating",
    "image_url",
    "description",
]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("authors", T.StringType()),
        T.StructField("original_publication_year", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("language_code", T.StringType()),
        T.StructField("average_rating", T.DoubleType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

ENRICHMENT_COLUMNS = ["ai_sentiment", "ai_summary"]

# Header line every staged CSV file must start with.
BRONZE_HEADER = ",".join(BRONZE_COLUMNS)

RAW_TABLE = "raw_books"
DIMENSIONS = ["dim_language", "dim_publication_year", "dim_book", "dim_author"]
SILVER_TABLES = DIMENSIONS + ["bridge_book_author", "fact_book_ratings"]
GOLD_TABLES = [
    "gold_author_performance",
    "gold_language_summary",
    "gold_publication_trends",
    "gold_decade_summary",
]
ALL_TABLES = [RAW_TABLE] + SILVER_TABLES + GOLD_TABLES

LAYER_OF = {RAW_TABLE: "bronze", **{t: "silver" for t in SILVER_TABLES}, **{t: "gold" for t in GOLD_TABLES}}

# Surrogate key column of each keyed table.
KEY_OF = {
    "dim_language": "language_key",
    "dim_publication_year": "year_key",
    "dim_book": "book_key",
    "dim_author": "author_key",
    "fact_book_ratings": "fact_key",
}

# Ids at or above this value were issued after the base catalogue.
NEW_ID_THRESHOLD = 5_000_000_001
