"""Loads that change what is already there: edits of known books, their history, and the withdrawal of files.

The insert-only load never touches a stored member. These jobs take the silver rows of the books concerned out and put
the rows of their present records in, so the work grows with the edits and not with the catalogue; gold is then rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookmart.operators import history, silver
from bookmart.operators import incremental as incr
from bookmart.plans.build import gold_refresh
from bookmart.plans.loads import bronze_shape, parse_staged
from bookmart.schemas import BRONZE_COLUMNS, NEW_ID_THRESHOLD, RAW_TABLE
from bookmart.session import kept_rows
from bookmart.sources import staged_csv
from bookmart.sources.store import Warehouse


def replace_books(wh: Warehouse, rows: DataFrame, ids: DataFrame, in_use: DataFrame, labels: DataFrame, short_labels: bool) -> None:
    """Give the books ``ids`` the silver rows that the bronze records ``rows`` call for, and no others.

    Languages, years and authors stay as long as a record of ``in_use`` names them. Members that stay keep their keys.
    """
    languages, years, authors, books = (wh.read(t) for t in ("dim_language", "dim_publication_year", "dim_author", "dim_book"))
    bridge, facts = wh.read("bridge_book_author"), wh.read("fact_book_ratings")
    removed = books.join(ids, "book_id", "left_semi").select("book_key")
    new = {
        "dim_language": (languages.join(in_use.select("language_code").distinct(), "language_code", "left_semi"),
                         incr.incr_dim_language(rows, languages, labels, short_names=short_labels)),
        "dim_publication_year": (years.join(silver.year_members(in_use).select("publication_year"), "publication_year", "left_semi"),
                                 incr.incr_dim_publication_year(rows, years, short_century=short_labels)),
        "dim_author": (authors.join(silver.author_members(in_use), "author_name", "left_semi"), incr.incr_dim_author(rows, authors)),
        "dim_book": (books.join(ids, "book_id", "left_anti"), silver.with_surrogate_key(silver.book_members(rows), "book_key", books)),
    }
    stored = {table: wh.replace(table, kept.unionByName(added)) for table, (kept, added) in new.items()}
    wh.replace("bridge_book_author", bridge.join(removed, "book_key", "left_anti").unionByName(
        silver.bridge_book_author(rows, stored["dim_book"], stored["dim_author"])))
    members = silver.fact_members(rows, stored["dim_book"], stored["dim_language"], stored["dim_publication_year"])
    wh.replace("fact_book_ratings", facts.join(removed, "book_key", "left_anti").unionByName(silver.with_surrogate_key(members, "fact_key", facts)))


def start_history(wh: Warehouse, book_records: DataFrame) -> None:
    """Store the catalogue as the first version of each book."""
    wh.create_layers()
    wh.replace("book_history", history.versions(history.catalogue_states(book_records)))


def record_drops(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Extend the stored history by the drop files not recorded before; the ids that they name.

    Rejected records are quarantined. Files are marked as recorded last, so an interrupted call can be repeated: the
    same states again change nothing.
    """
    if wh.exists("recorded_files", "audit"):
        lines = lines.join(wh.read("recorded_files", "audit"), "file_name", "left_anti")
    uploads = lines.groupBy("file_name").agg(F.min("modified_at").alias("modified_at"))
    parsed = parse_staged(lines)
    number = len(wh.segments("recorded_files", "audit"))
    wh.append("csv_rejects", parsed.where("reason != ''").select("file_name", "line_no", "record", "reason"), f"drops-{number}", "audit")
    states = kept_rows(history.drop_states(staged_csv.typed(parsed.where("reason = ''")), uploads), "states")
    wh.replace("book_history", history.extended(wh.read("book_history"), states))
    wh.append("recorded_files", uploads.select("file_name"), f"drops-{number}", "audit")
    return states.select("book_id").distinct()


def correction_load(wh: Warehouse, lines: DataFrame, labels: DataFrame) -> None:
    """Bring bronze, silver and gold to the current version of every book, edited and new ones alike.

    The warehouse holds one bronze row per book, as built from ``history.current_books``. Only books whose details
    changed are replaced, so a file loaded again changes nothing.
    """
    record_drops(wh, lines)
    stored = wh.read(RAW_TABLE)
    before = stored.select("book_id", F.struct(*history.DETAILS).alias("old"))
    current = history.current_books(wh.read("book_history")).join(before, "book_id", "left")
    rows = kept_rows(current.where(~F.struct(*history.DETAILS).eqNullSafe(F.col("old"))).select(*BRONZE_COLUMNS), "changed")
    ids = rows.select("book_id")
    if not ids.isEmpty():
        bronze = kept_rows(stored.join(ids, "book_id", "left_anti").unionByName(bronze_shape(rows, stored.columns)), "bronze")
        replace_books(wh, rows, ids, bronze, labels, short_labels=False)
        gold_refresh(wh)
        wh.replace(RAW_TABLE, bronze)  # last: until then a repeated call finds the same changes


def surplus_copies(lines: DataFrame) -> DataFrame:
    """(file_name) of every staged file that equals one of smaller name, line by line.

    Files are compared by two sums of line hashes, so no file is gathered in one place.
    """
    hashes = lines.select("file_name", "line_no", F.xxhash64("line_no", "line").alias("a"), F.xxhash64("line", "line_no").alias("b")).distinct()
    sums = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("a", "b")]
    files = hashes.groupBy("file_name").agg(F.count("*").alias("n"), *sums)
    first = files.groupBy("n", "a", "b").agg(F.min("file_name").alias("first"))
    return files.join(first, ["n", "a", "b"]).where("file_name != first").select("file_name")


def withdraw_files(wh: Warehouse, lines: DataFrame, names: DataFrame, labels: DataFrame, min_book_id: int | None = NEW_ID_THRESHOLD,
                   short_labels: bool = True) -> None:
    """Take the records of loaded files out of bronze, silver and gold again.

    ``lines`` holds the staged lines of those files, ``names`` their (file_name). Equal records of other files and of
    the base catalogue stay, once for each of them. Rows equal to a withdrawn record lose their enrichment, which the
    next enrichment fills in. Files never loaded, or withdrawn before, change nothing; withdrawn ones are not loaded again.
    """
    if wh.exists("withdrawn_files", "audit"):
        names = names.join(wh.read("withdrawn_files", "audit"), "file_name", "left_anti")
    names = names.join(wh.read("loaded_files", "audit"), "file_name", "left_semi").distinct().checkpoint()
    if names.isEmpty():
        return
    records = kept_rows(staged_csv.csv_ingest(lines.join(names, "file_name", "left_semi")), "withdrawn")
    identity = F.xxhash64(*BRONZE_COLUMNS)
    columns = wh.read(RAW_TABLE).columns
    for segment in wh.segments("loaded_files", "audit"):
        files = wh.read_segment("loaded_files", segment, "audit").join(names, "file_name", "left_semi")
        gone = records.join(files, "file_name", "left_semi").select(*BRONZE_COLUMNS)
        if segment not in wh.segments(RAW_TABLE) or gone.isEmpty():
            continue
        rows, hashes = wh.read_segment(RAW_TABLE, segment).withColumn("_id", identity), gone.select(identity.alias("_id")).distinct()
        equal = rows.join(hashes, "_id", "left_semi").select(*BRONZE_COLUMNS).exceptAll(gone)
        rest = rows.join(hashes, "_id", "left_anti").drop("_id").unionByName(bronze_shape(equal, columns))
        # Stored first, as the segment that is read is also the one written.
        wh.append(RAW_TABLE, wh.replace("rest_of_segment", rest, "audit"), segment)
    slice_ = incr.incr_slice(wh.read(RAW_TABLE), min_book_id)
    ids = incr.incr_slice(records, min_book_id).select("book_id").distinct()
    base = wh.read_segment(RAW_TABLE, "base").select(*BRONZE_COLUMNS)
    replace_books(wh, slice_.join(ids, "book_id", "left_semi"), ids, base.unionByName(slice_), labels, short_labels)
    gold_refresh(wh)
    wh.append("withdrawn_files", names, f"withdrawal-{len(wh.segments('withdrawn_files', 'audit'))}", "audit")
