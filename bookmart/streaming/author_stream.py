"""Author gold kept current while staged files stream into bronze.

Each micro-batch appends its accepted records to bronze (as the file
ingestion stream does) and then maintains silver insert-only, so that after
any sequence of batches silver equals one incremental load over the same
files:

* dimensions are sets, so a batch inserts the members of its own slice rows
  that are not present yet; a book tuple is new when its id is not in the
  base catalogue and the tuple is not stored yet;
* the bridge and the fact are joins of slice rows with book rows, so a batch
  adds (its rows x all book rows of their ids) plus (earlier slice rows x the
  book rows it inserted) - the standard delta of a join - and every
  (row, book row) pair is produced by exactly one batch;
* facts are kept only for book keys without a fact in the base catalogue.

Gold is then recomputed from silver. All writes of a batch go to segments
named after its batch id, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookmart.operators import incremental as incr
from bookmart.operators import silver
from bookmart.operators.keys import with_surrogate_key
from bookmart.plans.build import gold_refresh
from bookmart.schemas import BRONZE_COLUMNS, NEW_ID_THRESHOLD, RAW_TABLE
from bookmart.session import side_by_side
from bookmart.sources.store import Warehouse
from bookmart.streaming.file_ingest import batch_segment, ingest_batch, staged_stream

BASE_SEGMENT = "base"


def maintain_silver(wh: Warehouse, seg: str, labels: DataFrame, min_book_id: int = NEW_ID_THRESHOLD,
                    short_labels: bool = True) -> None:
    """Insert the silver rows that bronze segment `seg` adds; idempotent for a replayed segment."""
    new_rows = incr.incr_slice(wh.read_segment(RAW_TABLE, seg).select(*BRONZE_COLUMNS), min_book_id)
    old_rows = incr.incr_slice(wh.read(RAW_TABLE, exclude_segment=seg).select(*BRONZE_COLUMNS), min_book_id)

    def before(t: str) -> DataFrame:
        return wh.read(t, exclude_segment=seg)

    def add_books() -> None:
        books_before = before("dim_book")
        base_ids = wh.read_segment("dim_book", BASE_SEGMENT).where(F.col("book_id").isNotNull()).select("book_id").distinct()
        tuples = silver.book_members(new_rows).join(base_ids, "book_id", "left_anti")
        cond = [tuples[c].eqNullSafe(books_before[c]) for c in ("book_id", "title", "image_url", "description")]
        fresh = tuples.join(books_before.select("book_id", "title", "image_url", "description"), cond, "left_anti")
        wh.append("dim_book", with_surrogate_key(fresh, "book_key", books_before), seg)

    side_by_side(
        wh.spark,
        lambda: wh.append("dim_language", incr.incr_dim_language(new_rows, before("dim_language"), labels, short_names=short_labels), seg),
        lambda: wh.append("dim_publication_year", incr.incr_dim_publication_year(
            new_rows, before("dim_publication_year"), short_century=short_labels), seg),
        add_books,
        lambda: wh.append("dim_author", incr.incr_dim_author(new_rows, before("dim_author")), seg),
    )
    books = wh.read("dim_book")
    inserted = wh.read_segment("dim_book", seg)

    def add_pairs() -> None:
        authors = wh.read("dim_author")
        pairs = silver.bridge_pairs(silver.author_pairs(new_rows), books, authors).unionByName(
            silver.bridge_pairs(silver.author_pairs(old_rows), inserted, authors)
        ).distinct()
        bridge_new = pairs.join(before("bridge_book_author").select("book_key", "author_key"),
                                ["book_key", "author_key"], "left_anti")
        wh.append("bridge_book_author", bridge_new, seg)

    def add_facts() -> None:
        langs, years = wh.read("dim_language"), wh.read("dim_publication_year")
        delta = silver.fact_members(new_rows, books, langs, years).unionByName(
            silver.fact_members(old_rows, inserted, langs, years)
        )
        base_rated = wh.read_segment("fact_book_ratings", BASE_SEGMENT).select("book_key").distinct()
        facts = delta.join(base_rated, "book_key", "left_anti")
        wh.append("fact_book_ratings", with_surrogate_key(facts, "fact_key", before("fact_book_ratings")), seg)

    side_by_side(wh.spark, add_pairs, add_facts)


def run_author_stream(spark: SparkSession, landing_dir: str, wh: Warehouse, labels: DataFrame,
                      checkpoint_dir: str, min_book_id: int = NEW_ID_THRESHOLD) -> StreamingQuery:
    """Stream landing files into bronze, maintain silver and refresh gold after every batch."""
    ingest = ingest_batch(wh)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest(batch, batch_id)
        maintain_silver(wh, batch_segment(batch_id), labels, min_book_id)
        gold_refresh(wh)

    q = (
        staged_stream(spark, landing_dir)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
