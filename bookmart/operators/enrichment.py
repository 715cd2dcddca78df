"""Bronze enrichment with sentiment and summary, and the reports that read it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookmart.functions import preview
from bookmart.functions.numeric import round_half_away
from bookmart.operators.text import distinct_texts, sentiments, summaries, text_id
from bookmart.schemas import BRONZE_COLUMNS, ENRICHMENT_COLUMNS
from bookmart.session import kept_rows


class Enricher:
    """Sentiment and summary from the lexicon and the stop list."""

    def __init__(self, lexicon: DataFrame, stop_terms: DataFrame, n_sentences: int = 2):
        self.lexicon, self.stop_terms, self.n_sentences = lexicon, stop_terms, n_sentences

    def enrich(self, df: DataFrame) -> DataFrame:
        """Add or overwrite ai_sentiment and ai_summary; NULL where the description is NULL.

        Each distinct description is worked out once and joined back by its digest.
        """
        base = df.select(*[c for c in df.columns if c not in ENRICHMENT_COLUMNS])
        texts = distinct_texts(base)
        values = summaries(texts, self.stop_terms, self.n_sentences).join(sentiments(texts, self.lexicon), "text_id", "left").select(
            "text_id", F.coalesce("ai_sentiment", F.lit(0.0)).alias("ai_sentiment"), "ai_summary")
        # Stored, so that the join only meets two plain inputs and Spark can split a text that very many rows share.
        values = kept_rows(values, "enrichment")
        return base.withColumn("text_id", text_id(F.col("description"))).join(values, "text_id", "left").select(*base.columns, "ai_sentiment", "ai_summary")

    def fill_missing(self, df: DataFrame) -> DataFrame:
        """Enrich only described rows still missing a value; rows already enriched pass through.

        The rows are split first, so texts whose values are kept are not worked
        out again.
        """
        needs = F.col("description").isNotNull() & (F.col("ai_sentiment").isNull() | F.col("ai_summary").isNull())
        done = df.where(~needs)
        todo = self.enrich(df.where(needs))
        return done.unionByName(todo.select(*df.columns))


def add_enrichment_columns(df: DataFrame) -> DataFrame:
    """Add nullable ai_sentiment and ai_summary unless present."""
    out = df
    if "ai_sentiment" not in df.columns:
        out = out.withColumn("ai_sentiment", F.lit(None).cast("double"))
    if "ai_summary" not in df.columns:
        out = out.withColumn("ai_summary", F.lit(None).cast("string"))
    return out.select(*BRONZE_COLUMNS, *ENRICHMENT_COLUMNS)


def sentiment_preview(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The k highest scores with a 100-character description preview."""
    return (
        bronze.where(F.col("ai_sentiment").isNotNull())
        .orderBy(F.col("ai_sentiment").desc())
        .limit(k)
        .select("title", preview(F.col("description"), 100).alias("description_preview"), "ai_sentiment")
    )


def summary_preview(bronze: DataFrame, k: int = 10) -> DataFrame:
    """Any k summarised rows beside the first 150 characters of their description."""
    return (
        bronze.where(F.col("ai_summary").isNotNull())
        .limit(k)
        .select("title", preview(F.col("description"), 150).alias("original_description"), "ai_summary")
    )


def enrichment_coverage(bronze: DataFrame) -> DataFrame:
    """Total rows and rows holding a sentiment and a summary."""
    return bronze.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.count("ai_sentiment").cast("long").alias("rows_with_sentiment"),
        F.count("ai_summary").cast("long").alias("rows_with_summary"),
    )


def enriched_sample(bronze: DataFrame, k: int = 5) -> DataFrame:
    """Any k fully enriched rows with description and summary previews."""
    return (
        bronze.where(F.col("ai_sentiment").isNotNull() & F.col("ai_summary").isNotNull())
        .limit(k)
        .select(
            "book_id",
            "title",
            preview(F.col("description"), 100).alias("description_preview"),
            "ai_sentiment",
            preview(F.col("ai_summary"), 200).alias("summary_preview"),
        )
    )


def _extreme(bronze: DataFrame, k: int, descending: bool) -> DataFrame:
    order = F.col("ai_sentiment").desc() if descending else F.col("ai_sentiment").asc()
    return (
        bronze.where(F.col("ai_sentiment").isNotNull())
        .orderBy(order)
        .limit(k)
        .select("title", "ai_sentiment", preview(F.col("description"), 150).alias("description_preview"))
    )


def most_positive(bronze: DataFrame, k: int = 5) -> DataFrame:
    return _extreme(bronze, k, True)


def most_negative(bronze: DataFrame, k: int = 5) -> DataFrame:
    return _extreme(bronze, k, False)


def sentiment_by_language(bronze: DataFrame) -> DataFrame:
    """Mean sentiment per exact language code (NULL codes form one group), highest first."""
    return (
        bronze.where(F.col("ai_sentiment").isNotNull())
        .groupBy("language_code")
        .agg(F.count(F.lit(1)).cast("long").alias("book_count"),
             round_half_away(F.avg("ai_sentiment"), 3).alias("avg_sentiment"))
        .orderBy(F.col("avg_sentiment").desc(), F.col("language_code").asc_nulls_last())
    )


def author_sentiment_summary(dim_author: DataFrame, bridge: DataFrame, dim_book: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean sentiment of each author's described books, each book key once.

    Books are reduced to (book_key, score) before they meet the bridge.
    """
    described = dim_book.where(F.col("description").isNotNull())
    scores = sentiments(distinct_texts(described), lexicon)
    scored = described.select("book_key", text_id(F.col("description")).alias("text_id")).join(scores, "text_id", "left").select(
        "book_key", F.coalesce("ai_sentiment", F.lit(0.0)).alias("score"))
    per_author = bridge.join(scored, "book_key").groupBy("author_key").agg(
        F.count(F.lit(1)).cast("long").alias("described_books"), F.avg("score").alias("avg_score")
    )
    return per_author.join(dim_author.select("author_key", "author_name"), "author_key").select(
        "author_name", "described_books", round_half_away(F.col("avg_score"), 3).alias("avg_sentiment")
    )
