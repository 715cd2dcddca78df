"""Later drops, repeated loads and repeated index refreshes; all records are made up for the tests."""

from __future__ import annotations

import pytest
from conftest import lines_frame
from bookmart.plans import loads
from bookmart.schemas import BRONZE_COLUMNS
from bookmart.sources.staged_csv import csv_ingest

HEADER = ",".join(BRONZE_COLUMNS)


def drop(book: int, rating: str = "4.5", title: str = "A title") -> str:
    return f"{HEADER}\n{book},{book},Ann Author,2020,{title},eng,{rating},http://x.invalid/a,Some words\n"


def test_later_drops_load_with_default_arguments(spark, warehouse):
    labels = spark.createDataFrame([("eng", "English")], "language_code string, language_name string")
    loads.full_load(warehouse, lines_frame(spark, {"base.csv": drop(1)}), labels)
    first, second = (lines_frame(spark, {f"{n}.csv": drop(5_000_000_001 + n)}) for n in (1, 2))
    for lines, rows in ((first, 2), (second, 3), (second, 3)):
        counts = {r[0]: r[1] for r in loads.incremental_load(warehouse, lines, labels).collect()}
        assert counts[loads.RAW_TABLE] == counts["dim_book"] == counts["fact_book_ratings"] == rows


def test_a_written_step_keeps_its_keys_and_checks_are_stored(spark, warehouse):
    labels = spark.createDataFrame([("eng", "English")], "language_code string, language_name string")
    loads.full_load(warehouse, lines_frame(spark, {"base.csv": drop(1)}), labels)
    lines = lines_frame(spark, {"new.csv": drop(5_000_000_001).replace("Ann Author", "Bo New")})
    marked = warehouse.mark_step

    def stop(job: str, step: str) -> None:
        if step == "dim_author":
            raise InterruptedError  # written, but not logged
        marked(job, step)

    warehouse.mark_step = stop
    with pytest.raises(InterruptedError):
        loads.incremental_load(warehouse, lines, labels)
    warehouse.mark_step = marked
    part = warehouse.table_dir("dim_author") + "/v0000000001/increment-dim_author"
    written = warehouse.fs.list_names(part)
    loads.incremental_load(warehouse, lines, labels)
    assert warehouse.fs.list_names(part) == written
    assert sorted(map(tuple, warehouse.read("spot_checks", "audit").collect())) == [("decade", 1, 1), ("new_authors", 1, 1), ("years", 2, 0)]


def test_line_feed_after_a_number_and_text_after_quotes(spark):
    text = drop(1, '"4.5\n"') + drop(2, title='"q"x').split("\n", 1)[1]
    rows = csv_ingest(lines_frame(spark, {"a.csv": text})).collect()
    assert [(r.book_id, r.title) for r in rows] == [(2, "qx")]
