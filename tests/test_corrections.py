"""Edits of known books, their history, withdrawn files and loads by path; all records are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import lines_frame
from pyspark.sql import functions as F

from bookmart.operators import audit, history
from bookmart.operators.identities import author_identities, author_spellings
from bookmart.plans import corrections, loads
from bookmart.schemas import BRONZE_COLUMNS, GOLD_TABLES, SILVER_TABLES
from bookmart.session import new_workspace
from bookmart.sources.staged_csv import csv_ingest
from bookmart.sources.store import Warehouse

HEADER = ",".join(BRONZE_COLUMNS)
BRONZE = "row_index long, book_id long, authors string, original_publication_year double, title string, language_code string, average_rating double, image_url string, description string"
NEW = 5_000_000_001


def record(book: int | str, title: str = "A title", rating: str = "4.5", authors: str = "Ann Author", year: str = "2020", code: str = "eng") -> str:
    return f'1,{book},"{authors}",{year},{title},{code},{rating},http://x.invalid/a,Some words\n'


def csv(*records: str) -> str:
    return HEADER + "\n" + "".join(records)


@pytest.fixture()
def labels(spark):
    return spark.createDataFrame([("eng", "English"), ("fre", "French")], "language_code string, language_name string")


@pytest.fixture()
def catalogue(spark):
    row = ("Ann Author", 2020.0, "A title", "eng", 4.5, "http://x.invalid/a", "Some words")
    old = ("Bob Old, Ann Author", 1999.0, "Old", "fre", 3.0, None, None)
    return spark.createDataFrame([(1, 1, *row), (1, 1, *old), (2, 1, *row), (3, 2, *old), (4, None, *row)], BRONZE)


DROPS = {  # uploaded one day after the other
    "a.csv": csv(record(1), record(2, "Mid"), record(2, "New"), record(NEW, "Fresh", authors="Cy New"), record("x")),
    "b.csv": csv(record(1, rating="2.5"), record(2, "New")),
    "c.csv": csv(record(1), record(2, "new"), record(NEW + 1, code="ita", year="2031")),
}


def state(wh: Warehouse) -> list:
    return sorted(wh.read("book_history").select("book_id", "version", "title", "average_rating", "valid_from", "valid_to").collect())


def members(wh: Warehouse) -> list:
    return sorted(audit.gold_members({t: wh.read(t) for t in GOLD_TABLES}).collect())


def silver_rows(wh: Warehouse) -> dict[str, list]:
    """Silver without surrogate keys, which may differ between equal warehouses."""
    s = {t: wh.read(t) for t in SILVER_TABLES}
    books = s["dim_book"].select("book_key", "book_id", "title")
    s["bridge_book_author"] = s["bridge_book_author"].join(books, "book_key").join(s["dim_author"], "author_key")
    s["fact_book_ratings"] = s["fact_book_ratings"].join(books, "book_key").join(s["dim_language"], "language_key", "left").join(s["dim_publication_year"], "year_key", "left")
    return {t: sorted(map(tuple, df.select([c for c in df.columns if not c.endswith("_key")]).collect()), key=repr) for t, df in s.items()}


def warehouse_in(spark) -> Warehouse:
    return Warehouse(spark, new_workspace(spark, "test"))


def test_history_and_corrections_do_not_depend_on_how_drops_are_grouped(spark, labels, catalogue):
    days = [None, *(dt.datetime(2024, 7, 1 + i) for i in range(3))]
    expected = [
        (1, 1, "A title", 4.5, None, days[2]), (1, 2, "A title", 2.5, days[2], days[3]), (1, 3, "A title", 4.5, days[3], None),
        (2, 1, "Old", 3.0, None, days[1]), (2, 2, "New", 4.5, days[1], days[3]), (2, 3, "new", 4.5, days[3], None),
        (NEW, 1, "Fresh", 4.5, days[1], None), (NEW + 1, 1, "A title", 4.5, days[3], None)]
    lines = lines_frame(spark, DROPS)
    results = []
    for groups in ([["a.csv", "b.csv", "c.csv"]], [["a.csv"], ["a.csv", "b.csv", "c.csv"]]):
        wh = warehouse_in(spark)
        corrections.start_history(wh, catalogue)
        loads.build_base(wh, history.current_books(wh.read("book_history")), labels)
        for names in groups:
            corrections.correction_load(wh, lines.where(F.col("file_name").isin(names)), labels)
        assert [tuple(r) for r in state(wh)] == expected
        assert wh.read("csv_rejects", "audit").count() == 1
        results.append((members(wh), silver_rows(wh)))
    rebuilt = warehouse_in(spark)
    loads.build_base(rebuilt, history.current_books(wh.read("book_history")), labels)
    assert results == [(members(rebuilt), silver_rows(rebuilt))] * 2


def test_states_of_one_time_count_as_the_last_file_and_line(spark):
    lines = lines_frame(spark, {"b.csv": csv(record(1, "b")), "a.csv": csv(record(1, "a"))}).withColumn("modified_at", F.lit(dt.datetime(2024, 7, 1)))
    wh = warehouse_in(spark)
    corrections.start_history(wh, csv_ingest(lines).limit(0))
    for name in ("b.csv", "a.csv"):
        corrections.record_drops(wh, lines.where(F.col("file_name") == name))
    assert [r.title for r in state(wh)] == ["b"]


def test_withdrawn_copies_leave_what_a_load_without_them_gives(spark, labels, catalogue):
    files = {**DROPS, "a (1).csv": DROPS["a.csv"], "a (2).csv": DROPS["a.csv"].replace("Fresh", "Fresher").replace("Cy New", "Di Other")}
    lines = lines_frame(spark, files)
    assert [r.file_name for r in corrections.surplus_copies(lines).collect()] == ["a.csv"]
    names = spark.createDataFrame([("a (1).csv",), ("a (2).csv",), ("unknown.csv",)], "file_name string")
    changed, clean = warehouse_in(spark), warehouse_in(spark)
    for wh, loaded in ((changed, lines), (clean, lines.join(names, "file_name", "left_anti"))):
        loads.build_base(wh, catalogue, labels)
        loads.incremental_load(wh, loaded, labels)
    for _ in range(2):
        corrections.withdraw_files(changed, lines, names, labels)
        assert members(changed) == members(clean)
        assert silver_rows(changed) == silver_rows(clean)
        assert sorted(changed.read("raw_books").collect(), key=repr) == sorted(clean.read("raw_books").collect(), key=repr)
        assert changed.read("withdrawn_files", "audit").count() == 2


def test_files_of_equal_names_load_by_path(spark, labels, tmp_path):
    for place, book in (("drops/a b+c.csv", 1), ("again/1/a b+c.csv", 2), ("drops/later.csv", NEW)):
        (tmp_path / place).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / place).write_text(csv(record(book), record("bad")))
    later = tmp_path / "drops/later.csv"
    waiting = later.rename(tmp_path.parent / f"{tmp_path.name}-later.csv")
    wh = warehouse_in(spark)
    counts = {r.table_name: r.row_count for r in loads.load_path(wh, str(tmp_path), labels).collect()}
    assert (counts["raw_books"], counts["gold_publication_trends"]) == (2, 1)
    waiting.rename(later)
    for _ in range(2):
        assert {r.table_name: r.row_count for r in loads.load_path(wh, str(later), labels).collect()}["fact_book_ratings"] == 3
    assert sorted(r.file_name for r in wh.read("loaded_files", "audit").collect()) == ["again/1/a b+c.csv", "drops/a b+c.csv", "drops/later.csv"]
    assert wh.read("csv_rejects", "audit").count() == 3


def test_differences_between_gold_tables(spark, labels, catalogue):
    kept, rebuilt = warehouse_in(spark), warehouse_in(spark)
    loads.build_base(kept, catalogue, labels)
    loads.build_base(rebuilt, catalogue.where("row_index < 3").withColumn("language_code", F.lit("eng")), labels)
    sides = [{t: wh.read(t) for t in GOLD_TABLES} for wh in (kept, rebuilt)]
    assert audit.gold_differences(sides[0], sides[0]).count() == 0
    found = {(r.table_name, r.member): (r.difference, r.kept_books, r.rebuilt_books) for r in audit.gold_differences(*sides).collect()}
    assert found[("gold_language_summary", "fre")] == ("extra", 3, None)
    assert found[("gold_author_performance", "Bob Old")] == ("changed", 3, 2)
    assert {member: row[0] for (table, member), row in found.items() if table == "gold_decade_summary"} == {"1990s 20th": "changed"}
    assert audit.gold_differences(sides[1], sides[0]).where("difference = 'missing'").count() == 1


def test_spellings_of_one_author(spark):
    cells = [(1, "Ann Groß,Bo Li"), (2, "ANN GROSS, jr. ,Bo  Li"), (3, "ann gross , BO LI"), (3, "Jr., Cy"), (None, "Cy,cy,,CY "), (4, "Ann Groß"), (4, None), (5, " Bo Li")]
    rows = spark.createDataFrame(cells, "book_id long, authors string")
    mapping = author_spellings(rows)
    assert sorted(tuple(r) for r in author_identities(rows, mapping).collect()) == [
        ("ANN GROSS, jr.", 1, 1), ("Ann Groß", 2, 3), ("Bo Li", 2, 4), ("Cy", 3, 1), ("Jr.", 1, 1)]
    assert {r.spelling: r.author_name for r in mapping.collect()}["ann gross"] == "Ann Groß"
