"""Full, bronze-append and incremental loads, resumable step by step.

Every write of a step goes to a segment named after the load and the step,
in overwrite mode, and the step is logged only after its writes. A run that
stops anywhere can therefore be started again with the same load id: logged
steps are skipped, an unfinished step replaces its own partial output, and
the keys handed out by finished steps are never recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookmart.operators import incremental as incr
from bookmart.operators.audit import row_counts, snapshot
from bookmart.plans.build import gold_refresh, silver_build
from bookmart.schemas import ALL_TABLES, BRONZE_COLUMNS, NEW_ID_THRESHOLD, RAW_TABLE
from bookmart.session import kept_rows
from bookmart.sources import staged_csv
from bookmart.sources.landing import read_landing_lines
from bookmart.sources.store import Warehouse

WATCHED_TABLES = [
    "raw_books",
    "dim_book",
    "dim_author",
    "fact_book_ratings",
    "gold_author_performance",
    "gold_publication_trends",
]

INCREMENT_STEPS = [
    "bronze_append",
    "before_snapshot",
    "dim_language",
    "dim_publication_year",
    "dim_book",
    "dim_author",
    "bridge_book_author",
    "fact_book_ratings",
    "gold_refresh",
    "after_snapshot",
    "spot_checks",
]

# Members that a load of recent drops should bring into gold.
EXPECTED_YEARS, EXPECTED_DECADE = [2023, 2024], "2020s"


def bronze_shape(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project accepted records to the stored bronze columns; extra ones start NULL."""
    types = {"ai_sentiment": "double", "ai_summary": "string"}
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types.get(c, "string")).alias(c)
                       for c in columns])


def parse_staged(lines: DataFrame) -> DataFrame:
    """The full classification of staged records, stored; only rejected ones keep their raw text.

    Materialising the whole parse once means the accepted and rejected
    outputs, and the per-file results, come from one reading of the lines.
    """
    parsed = staged_csv.classified(staged_csv.parsed_records(lines))
    return kept_rows(parsed.withColumn("record", F.when(F.col("reason") != "", F.col("record"))), "parsed")


def bronze_append(wh: Warehouse, lines: DataFrame, segment: str) -> DataFrame:
    """Append accepted records of files not loaded before; record files, rejects and per-file results.

    Returns the accepted rows written (file_name, line_no and bronze columns).
    """
    if wh.exists("loaded_files", "audit"):
        loaded = wh.read("loaded_files", "audit", exclude_segment=segment).select("file_name")
        lines = lines.join(loaded, "file_name", "left_anti")
    parsed = parse_staged(lines)
    accepted = staged_csv.typed(parsed.where(F.col("reason") == ""))
    rejects = parsed.where(F.col("reason") != "").select("file_name", "line_no", "record", "reason")
    columns = wh.read(RAW_TABLE).columns if wh.exists(RAW_TABLE) else BRONZE_COLUMNS
    wh.append(RAW_TABLE, bronze_shape(accepted, columns), segment)
    wh.append("csv_rejects", rejects, segment, layer="audit")
    results = staged_csv.file_results(parsed, lines.select("file_name").distinct())
    wh.append("load_file_results", results, segment, layer="audit")
    wh.append("loaded_files", lines.select("file_name").distinct(), segment, layer="audit")
    return accepted


def full_load(wh: Warehouse, lines: DataFrame, labels: DataFrame, hot_key_rows: int | None = 1_000_000) -> DataFrame:
    """Staged files into an empty warehouse: bronze, quarantine, silver and gold; counts of all eleven tables."""
    wh.create_layers()
    parsed = parse_staged(lines)
    accepted = staged_csv.typed(parsed.where(F.col("reason") == "")).select(*BRONZE_COLUMNS)
    bronze = wh.replace(RAW_TABLE, accepted)
    wh.replace("csv_rejects", parsed.where(F.col("reason") != "").select("file_name", "line_no", "record", "reason"),
               "audit")
    wh.replace("loaded_files", lines.select("file_name").distinct(), "audit")
    silver_build(wh, bronze, labels, hot_key_rows)
    gold_refresh(wh)
    return row_counts({t: wh.read(t) for t in ALL_TABLES})


def build_base(wh: Warehouse, book_records: DataFrame, labels: DataFrame,
               hot_key_rows: int | None = 1_000_000) -> None:
    """Bronze from an already typed catalogue, then silver and gold."""
    wh.create_layers()
    bronze = wh.replace(RAW_TABLE, book_records.select(*BRONZE_COLUMNS))
    silver_build(wh, bronze, labels, hot_key_rows)
    gold_refresh(wh)


def spot_checks(wh: Warehouse, new_authors: str) -> DataFrame:
    """(check_name, expected, found): how many new authors, recent years and recent decades gold should and does have."""
    names = wh.read_segment("dim_author", new_authors).select("author_name")
    authors = names.join(wh.read("gold_author_performance").select("author_name", F.lit(1).alias("known")), "author_name", "left")
    years = wh.read("gold_publication_trends").where(F.col("publication_year").isin(EXPECTED_YEARS))
    decades = wh.read("gold_decade_summary").where(F.col("decade") == EXPECTED_DECADE).select("decade").distinct()
    checks = [authors.agg(F.lit("new_authors").alias("check_name"), F.count("*").alias("expected"), F.count("known").alias("found")),
              years.agg(F.lit("years").alias("check_name"), F.lit(len(EXPECTED_YEARS)).cast("long").alias("expected"), F.count("*").alias("found")),
              decades.agg(F.lit("decade").alias("check_name"), F.lit(1).cast("long").alias("expected"), F.count("*").alias("found"))]
    return checks[0].unionByName(checks[1]).unionByName(checks[2])


def next_load(wh: Warehouse) -> str:
    """The id of the first load without its final counts: increment, increment-2, ..."""
    number, load_id = 1, "increment"
    while wh.step_done(f"incremental-{load_id}", "final_counts"):
        number += 1
        load_id = f"increment-{number}"
    return load_id


def incremental_load(wh: Warehouse, lines: DataFrame, labels: DataFrame, load_id: str | None = None,
                     min_book_id: int | None = NEW_ID_THRESHOLD, short_labels: bool = True,
                     hot_key_rows: int | None = 1_000_000, stop_after: str | None = None) -> DataFrame:
    """Append staged files, insert new silver members of the slice, rebuild gold; counts of all tables.

    Steps run in ``INCREMENT_STEPS`` order; logged steps are skipped. With
    ``stop_after`` the run ends after that step, as an interrupted run would.
    Without a ``load_id`` an unfinished load is resumed, or else the files not
    loaded before make up the next one; if there are none, nothing changes.
    """
    if load_id is None:
        load_id = next_load(wh)
        if not wh.step_done(f"incremental-{load_id}", "initial_counts") and wh.exists("loaded_files", "audit"):
            loaded = wh.read("loaded_files", "audit")
            if lines.select("file_name").join(loaded, "file_name", "left_anti").isEmpty():
                return row_counts({t: wh.read(t) for t in ALL_TABLES})
    job = f"incremental-{load_id}"

    def seg(step: str) -> str:
        return f"{load_id}-{step}"

    def run(step: str, fn) -> bool:
        if not wh.step_done(job, step):
            fn()
            wh.mark_step(job, step)
        return stop_after == step

    if not wh.step_done(job, "initial_counts"):
        wh.append("load_counts", snapshot("INITIAL", {t: wh.read(t) for t in ALL_TABLES}).withColumn("load_id", F.lit(load_id)), seg("initial"), "audit")
        wh.mark_step(job, "initial_counts")

    def slice_() -> DataFrame:
        return incr.incr_slice(wh.read(RAW_TABLE), min_book_id)

    def step_bronze():
        bronze_append(wh, lines, seg("bronze"))

    def step_before():
        snap = snapshot("BEFORE LOAD", {t: wh.read(t) for t in WATCHED_TABLES}).withColumn("load_id", F.lit(load_id))
        wh.append("load_snapshots", snap, seg("before"), "audit")

    def insert(table: str, rows_fn):
        def go():
            if seg(table) in wh.segments(table):
                return  # written in full by a run that stopped before its log entry; later steps may hold its keys
            wh.append(table, rows_fn(lambda t: wh.read(t, exclude_segment=seg(table) if t == table else None)),
                      seg(table))
        return go

    steps = {
        "bronze_append": step_bronze,
        "before_snapshot": step_before,
        "dim_language": insert("dim_language", lambda r: incr.incr_dim_language(
            slice_(), r("dim_language"), labels, short_names=short_labels)),
        "dim_publication_year": insert("dim_publication_year", lambda r: incr.incr_dim_publication_year(
            slice_(), r("dim_publication_year"), short_century=short_labels)),
        "dim_book": insert("dim_book", lambda r: incr.incr_dim_book(slice_(), r("dim_book"))),
        "dim_author": insert("dim_author", lambda r: incr.incr_dim_author(slice_(), r("dim_author"))),
        "bridge_book_author": insert("bridge_book_author", lambda r: incr.incr_bridge_book_author(
            slice_(), r("dim_book"), r("dim_author"), r("bridge_book_author"))),
        "fact_book_ratings": insert("fact_book_ratings", lambda r: incr.incr_fact_book_ratings(
            slice_(), r("dim_book"), r("dim_language"), r("dim_publication_year"), r("fact_book_ratings"),
            hot_key_rows)),
        "gold_refresh": lambda: gold_refresh(wh),
        "after_snapshot": lambda: wh.append(
            "load_snapshots", snapshot("AFTER LOAD", {t: wh.read(t) for t in WATCHED_TABLES}).withColumn("load_id", F.lit(load_id)), seg("after"), "audit"),
        "spot_checks": lambda: wh.append("spot_checks", spot_checks(wh, seg("dim_author")), seg("checks"), "audit"),
    }
    for step in INCREMENT_STEPS:
        if run(step, steps[step]):
            break
    if stop_after is None and not wh.step_done(job, "final_counts"):
        wh.append("load_counts", snapshot("FINAL", {t: wh.read(t) for t in ALL_TABLES}).withColumn("load_id", F.lit(load_id)), seg("final"), "audit")
        wh.mark_step(job, "final_counts")
    return row_counts({t: wh.read(t) for t in ALL_TABLES})


def load_path(wh: Warehouse, path: str, labels: DataFrame) -> DataFrame:
    """Load one CSV file, or every file below a folder, and rebuild gold; counts of all eleven tables.

    The first call fills an empty warehouse and remembers its folder. Later calls add new files as an incremental
    load does. A file is known by its path below that first folder: equal names in two subfolders are two files, and
    a path loaded before adds nothing.
    """
    noted = f"{wh.root}/_jobs/landing_root"
    root = wh.fs.read_text(noted)
    first = root is None or not wh.exists("gold_decade_summary")
    if first:
        root = path
        wh.fs.write_text(noted, root)
    lines = read_landing_lines(wh.spark, path, root=root)
    return full_load(wh, lines, labels) if first else incremental_load(wh, lines, labels)


def load_growth(wh: Warehouse, load_id: str = "increment") -> DataFrame:
    """Rows each table gained in a load, from the counts before any change and after the rebuild."""
    counts = wh.read("load_counts", "audit").where(
        (F.col("load_id") == load_id) & F.col("status").isin("INITIAL", "FINAL"))
    pivot = counts.groupBy("table_name").agg(
        F.max(F.when(F.col("status") == "INITIAL", F.col("row_count"))).alias("before_count"),
        F.max(F.when(F.col("status") == "FINAL", F.col("row_count"))).alias("after_count"),
    )
    return pivot.select(
        "table_name",
        F.col("before_count").cast("long").alias("before_count"),
        F.col("after_count").cast("long").alias("after_count"),
        (F.col("after_count") - F.col("before_count")).cast("long").alias("added"),
    )


def load_snapshots(wh: Warehouse, load_id: str = "increment") -> DataFrame:
    """The stored BEFORE LOAD and AFTER LOAD snapshots of one load."""
    return wh.read("load_snapshots", "audit").where(F.col("load_id") == load_id).select(
        "status", "table_name", "row_count")
