"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

The folder holds parquet tables named ``<table>.parquet``: ``book_records``
(the typed base catalogue), ``staged_lines`` (lines of the CSV drop files),
``language_labels``, ``sentiment_lexicon``, ``stop_terms``,
``search_requests`` and ``rated_descriptions``.

Jobs that need a built warehouse build it under the session's checkpoint
folder. Within one session a warehouse built for a folder is reused by the
jobs that only read it; jobs that change a warehouse get their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookmart.operators import abstracts, audit, cube, enrichment, history, identities, meaning, reports, search
from bookmart.operators import text as text_ops
from bookmart.operators.incremental import incr_slice
from bookmart.plans import build, corrections, loads
from bookmart.plans import enrich as enrich_plan
from bookmart.plans import search_service as search_plan
from bookmart.schemas import BRONZE_COLUMNS, GOLD_TABLES, SILVER_TABLES
from bookmart.session import new_workspace, tune
from bookmart.sources import landing, staged_csv
from bookmart.sources.store import Warehouse

INCREMENT_ID = "increment"
_BUILT: dict[tuple, object] = {}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _memo(spark: SparkSession, data_dir: str, what: str, make):
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), what)
    if key not in _BUILT:
        _BUILT[key] = make()
    return _BUILT[key]


def _fresh(spark: SparkSession, name: str) -> Warehouse:
    tune(spark)
    return Warehouse(spark, new_workspace(spark, name))


def base_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Bronze from book_records with silver and gold built from it (reused within a session)."""

    def make():
        wh = _fresh(spark, "base")
        loads.build_base(wh, table(spark, data_dir, "book_records"), table(spark, data_dir, "language_labels"))
        return wh

    return _memo(spark, data_dir, "base", make)


def incremented_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The base warehouse followed by one incremental load of every staged file."""

    def make():
        wh = _fresh(spark, "incremental")
        labels = table(spark, data_dir, "language_labels")
        loads.build_base(wh, table(spark, data_dir, "book_records"), labels)
        loads.incremental_load(wh, table(spark, data_dir, "staged_lines"), labels, INCREMENT_ID)
        return wh

    return _memo(spark, data_dir, "incremental", make)


def enriched_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Bronze from book_records rewritten with sentiment and summary."""

    def make():
        wh = _fresh(spark, "enriched")
        wh.create_layers()
        wh.replace("raw_books", table(spark, data_dir, "book_records").select(*BRONZE_COLUMNS))
        enrich_plan.enrichment_job(wh, table(spark, data_dir, "sentiment_lexicon"), table(spark, data_dir, "stop_terms"))
        return wh

    return _memo(spark, data_dir, "enriched", make)


def search_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    def make():
        wh = _fresh(spark, "search")
        wh.create_layers()
        search_plan.write_index(wh, search.build_index(table(spark, data_dir, "book_records")))
        return wh

    return _memo(spark, data_dir, "search", make)


# -- staged CSV ---------------------------------------------------------------

def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_csv.csv_ingest(table(spark, data_dir, "staged_lines"))


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_csv.null_token_fields(staged_csv.parsed_records(table(spark, data_dir, "staged_lines")))


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored quarantine table of one tolerant read."""
    return _fresh(spark, "quarantine").replace("csv_rejects", staged_csv.csv_rejects(table(spark, data_dir, "staged_lines")), "audit")


def load_file_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored outcome of each file of one tolerant read."""
    return _fresh(spark, "file-results").replace("load_file_results", staged_csv.load_file_results(table(spark, data_dir, "staged_lines")), "audit")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_files(table(spark, data_dir, "staged_lines"))


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_header_check(table(spark, data_dir, "staged_lines"))


# -- silver and gold over the base catalogue -----------------------------------

def _read(spark, data_dir, name):
    return base_warehouse(spark, data_dir).read(name)


def dim_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "dim_language")


def dim_publication_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "dim_publication_year")


def dim_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "dim_book")


def dim_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "dim_author")


def bridge_book_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "bridge_book_author")


def fact_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "fact_book_ratings")


def gold_author_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "gold_author_performance")


def gold_language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "gold_language_summary")


def gold_publication_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "gold_publication_trends")


def gold_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "gold_decade_summary")


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from book_records into a new warehouse; counts of the six tables."""
    wh = _fresh(spark, "silver")
    wh.create_layers()
    bronze = wh.replace("raw_books", table(spark, data_dir, "book_records").select(*BRONZE_COLUMNS))
    out = build.silver_build(wh, bronze, table(spark, data_dir, "language_labels"))
    return audit.row_counts(out)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = base_warehouse(spark, data_dir)
    out = build.gold_refresh(wh)
    return audit.row_counts(out)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.warehouse_counts(base_warehouse(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = base_warehouse(spark, data_dir)
    return audit.table_preview({t: wh.read(t) for t in ["raw_books"] + SILVER_TABLES})


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = base_warehouse(spark, data_dir)
    return audit.key_integrity({t: wh.read(t) for t in SILVER_TABLES})


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_authors(_read(spark, data_dir, "gold_author_performance"))


def language_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.language_comparison(_read(spark, data_dir, "gold_language_summary"))


def best_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_decades(_read(spark, data_dir, "gold_publication_trends"))


def rating_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_by_language(_read(spark, data_dir, "fact_book_ratings"), _read(spark, data_dir, "dim_language"))


def highest_rated_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.highest_rated_decade(_read(spark, data_dir, "fact_book_ratings"),
                                        _read(spark, data_dir, "dim_publication_year"))


def books_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.books_per_author(_read(spark, data_dir, "bridge_book_author"), _read(spark, data_dir, "dim_author"))


# -- loads ----------------------------------------------------------------------

def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _fresh(spark, "full-load")
    return loads.full_load(wh, table(spark, data_dir, "staged_lines"), table(spark, data_dir, "language_labels"))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.warehouse_counts(incremented_warehouse(spark, data_dir))


def incremental_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental load stopped after the book dimension step, then run twice more to the end."""
    wh = _fresh(spark, "replay")
    labels = table(spark, data_dir, "language_labels")
    lines = table(spark, data_dir, "staged_lines")
    loads.build_base(wh, table(spark, data_dir, "book_records"), labels)
    loads.incremental_load(wh, lines, labels, INCREMENT_ID, stop_after="dim_book")
    loads.incremental_load(wh, lines, labels, INCREMENT_ID)
    return loads.incremental_load(wh, lines, labels, INCREMENT_ID)


def _inc(spark, data_dir, name):
    return incremented_warehouse(spark, data_dir).read(name)


def _inserted(spark, data_dir, name):
    return incremented_warehouse(spark, data_dir).read_segment(name, f"{INCREMENT_ID}-{name}")


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inc(spark, data_dir, "raw_books").select(*BRONZE_COLUMNS)


def incr_slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return incr_slice(_inc(spark, data_dir, "raw_books"))


def incr_dim_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inserted(spark, data_dir, "dim_language")


def incr_dim_publication_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inserted(spark, data_dir, "dim_publication_year")


def incr_dim_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inserted(spark, data_dir, "dim_book")


def incr_dim_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inserted(spark, data_dir, "dim_author")


def incr_bridge_book_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inserted(spark, data_dir, "bridge_book_author")


def incr_fact_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inserted(spark, data_dir, "fact_book_ratings")


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_snapshots(incremented_warehouse(spark, data_dir), INCREMENT_ID)


def load_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_growth(incremented_warehouse(spark, data_dir), INCREMENT_ID)


def check_new_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    names = _inserted(spark, data_dir, "dim_author").select("author_name")
    return audit.check_members(_inc(spark, data_dir, "gold_author_performance"), "author_name", names)


def check_new_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.check_members(_inc(spark, data_dir, "gold_publication_trends"), "publication_year", [2023, 2024])


def check_new_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.check_members(_inc(spark, data_dir, "gold_decade_summary"), "decade", ["2020s"])


def book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every book: the catalogue's, then one per drop that changed its details."""
    wh = _fresh(spark, "history")
    corrections.start_history(wh, table(spark, data_dir, "book_records"))
    corrections.record_drops(wh, table(spark, data_dir, "staged_lines"))
    return wh.read("book_history").select(*history.HISTORY_COLUMNS)


def correction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold members after drops have corrected known books and added new ones."""
    wh, labels = _fresh(spark, "corrections"), table(spark, data_dir, "language_labels")
    corrections.start_history(wh, table(spark, data_dir, "book_records"))
    loads.build_base(wh, history.current_books(wh.read("book_history")), labels)
    corrections.correction_load(wh, table(spark, data_dir, "staged_lines"), labels)
    return _members(wh)


def file_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold members after an incremental load whose repeated uploads were withdrawn again."""
    wh, labels, lines = _fresh(spark, "withdrawal"), table(spark, data_dir, "language_labels"), table(spark, data_dir, "staged_lines")
    loads.build_base(wh, table(spark, data_dir, "book_records"), labels)
    loads.incremental_load(wh, lines, labels, INCREMENT_ID)
    corrections.withdraw_files(wh, lines, corrections.surplus_copies(lines), labels)
    return _members(wh)


def _members(wh: Warehouse) -> DataFrame:
    return audit.gold_members({t: wh.read(t) for t in GOLD_TABLES}).select("table_name", "member", "total_books", "avg_rating")


def rebuild_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold members that differ between the incrementally kept warehouse and one rebuilt from all of its bronze."""
    kept, rebuilt = incremented_warehouse(spark, data_dir), _fresh(spark, "rebuilt")
    loads.build_base(rebuilt, kept.read("raw_books"), table(spark, data_dir, "language_labels"))
    return audit.gold_differences(*({t: wh.read(t) for t in GOLD_TABLES} for wh in (kept, rebuilt)))


def author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with their spellings merged; the mapping from spelling to author is stored."""
    wh, records = _fresh(spark, "identities"), table(spark, data_dir, "book_records")
    return identities.author_identities(records, wh.replace("author_spellings", identities.author_spellings(records)))


def analyst_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cube of book counts and mean ratings by language, decade and author."""
    return _fresh(spark, "cube").replace("analyst_cube", cube.analyst_cube(build.read_silver(base_warehouse(spark, data_dir))))


# -- enrichment -----------------------------------------------------------------

def text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_ops.text_sentiment(table(spark, data_dir, "book_records"), table(spark, data_dir, "sentiment_lexicon"))


def text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_ops.text_summary(table(spark, data_dir, "book_records"), table(spark, data_dir, "stop_terms"))


def _enriched(spark, data_dir):
    return enriched_warehouse(spark, data_dir).read("raw_books")


def enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def incremental_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _fresh(spark, "incremental-enrichment")
    wh.create_layers()
    wh.replace("raw_books", table(spark, data_dir, "book_records").select(*BRONZE_COLUMNS))
    lex, stop = table(spark, data_dir, "sentiment_lexicon"), table(spark, data_dir, "stop_terms")
    enrich_plan.enrichment_job(wh, lex, stop)
    loads.bronze_append(wh, table(spark, data_dir, "staged_lines"), "staged")
    return enrich_plan.fill_missing(wh, lex, stop)


def sentiment_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.sentiment_preview(_enriched(spark, data_dir))


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.summary_preview(_enriched(spark, data_dir))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.enrichment_coverage(_enriched(spark, data_dir))


def enriched_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.enriched_sample(_enriched(spark, data_dir))


def most_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.most_positive(_enriched(spark, data_dir))


def most_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.most_negative(_enriched(spark, data_dir))


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.sentiment_by_language(_enriched(spark, data_dir))


def author_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.author_sentiment_summary(_read(spark, data_dir, "dim_author"),
                                               _read(spark, data_dir, "bridge_book_author"),
                                               _read(spark, data_dir, "dim_book"), table(spark, data_dir, "sentiment_lexicon"))


# -- search ---------------------------------------------------------------------

def _index(spark, data_dir):
    return search_plan.read_index(search_warehouse(spark, data_dir))


def search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _index(spark, data_dir).term_stats


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.text_search(_index(spark, data_dir), table(spark, data_dir, "search_requests"))


def search_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_json(_index(spark, data_dir), table(spark, data_dir, "search_requests"))


def search_service(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _fresh(spark, "search-service")
    wh.create_layers()
    return search_plan.search_service(wh, table(spark, data_dir, "book_records"),
                                      table(spark, data_dir, "search_requests"))


def reference_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    queries = spark.createDataFrame(search.REFERENCE_QUERIES, "query_no int, query string")
    return search.reference_searches(_index(spark, data_dir), queries)


def search_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _fresh(spark, "search-refresh")
    wh.create_layers()
    wh.replace("raw_books", table(spark, data_dir, "book_records").select(*BRONZE_COLUMNS))
    search_plan.write_index(wh, search.build_index(wh.read("raw_books")))
    accepted = loads.bronze_append(wh, table(spark, data_dir, "staged_lines"), "staged")
    return search_plan.refresh_index(wh, accepted.select(*BRONZE_COLUMNS), "staged").term_stats


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid search request answered by meaning: the entries closest to its query, up to its limit."""
    vectors = table(spark, data_dir, "word_vectors")
    requests = search.parse_requests(table(spark, data_dir, "search_requests")).where("valid").select("request_id", "query", "limit")
    index = meaning.build_vector_index(table(spark, data_dir, "book_records"), vectors)
    return requests.join(meaning.search_by_meaning(index, requests, vectors), "query").where("rank <= limit").drop("query", "limit")


def abstractive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct description with a short summary in the model's own words."""
    return abstracts.abstractive_summaries(*(table(spark, data_dir, t) for t in ("book_records", "summary_bigrams", "summary_cues")))


# -- networks, sketches and learned models ---------------------------------------

def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookmart.operators.graph import coauthor_components as components

    return components(_read(spark, data_dir, "bridge_book_author"), _read(spark, data_dir, "dim_author"))


def approx_author_book_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookmart.operators.approx import approx_author_book_counts as approx

    return approx(_read(spark, data_dir, "bridge_book_author"), _read(spark, data_dir, "fact_book_ratings"),
                  _read(spark, data_dir, "dim_author"))


def approx_language_book_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookmart.operators.approx import approx_language_book_counts as approx

    return approx(_read(spark, data_dir, "fact_book_ratings"), _read(spark, data_dir, "dim_language"))


def sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training fold, store the model and the catalogue labels; return held-out predictions."""
    from bookmart.operators import sentiment_model as sm

    wh = _fresh(spark, "sentiment-model")
    wh.create_layers()
    training, held = sm.holdout_split(table(spark, data_dir, "rated_descriptions"))
    model = sm.fit(training)
    model.write().overwrite().save(f"{wh.root}/models/sentiment")
    descriptions = table(spark, data_dir, "book_records").where("description IS NOT NULL").select("description").distinct()
    wh.replace("description_labels", sm.predict(model, descriptions, "description")
               .select("text", "predicted_label", "model_score"), "audit")
    return sm.predict(model, held).select("sample_id", "predicted_label")


def model_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct catalogue description scored P(positive) - P(negative) by the learned model."""
    from bookmart.operators import sentiment_model as sm

    training, _ = sm.holdout_split(table(spark, data_dir, "rated_descriptions"))
    model = sm.fit(training)
    descriptions = table(spark, data_dir, "book_records").where("description IS NOT NULL").select("description").distinct()
    return sm.predict(model, descriptions, "description").select(
        F.col("text").alias("description"), F.col("model_score").alias("ai_sentiment"))
