"""Work that must not grow faster than the tables: stored rows, text scoring and sketches."""

from __future__ import annotations

import re
import threading

from pyspark.sql import functions as F

from bookmart.operators import abstracts, approx, text
from bookmart.plans.loads import parse_staged
from bookmart.schemas import BRONZE_HEADER
from bookmart.session import new_workspace, side_by_side
from bookmart.sources.store import Warehouse


def test_tables_are_stored_compressed(spark):
    wh = Warehouse(spark, new_workspace(spark, "compressed"))
    wh.replace("raw_books", spark.range(10))
    names = wh.fs.list_names(f"{wh.current_version_dir('raw_books')}/base")
    assert any(n.endswith(".zstd.parquet") for n in names)


def test_only_rejected_records_keep_their_raw_text(spark):
    lines = [BRONZE_HEADER, "1,5000000001,Ann Reed,2024,Dusk,eng,4.1,,", "2,5000000002,too,few"]
    staged = spark.createDataFrame([("a.csv", n, t) for n, t in enumerate(lines, 1)], "file_name string, line_no long, line string")
    assert {(r.line_no, r.reason, r.record) for r in parse_staged(staged).collect()} == {(2, "", None), (3, "field_count", lines[2])}


def test_more_texts_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(text, "TEXTS_PER_TASK", 10)
    rows = spark.range(95).select((F.col("id") % 90).cast("string").alias("description"))
    texts = text.distinct_texts(rows)
    assert texts.rdd.getNumPartitions() == 10
    assert texts.count() == 90


def test_author_counts_do_not_multiply_with_repeated_facts(spark):
    bridge = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (3, 8)], "book_key long, author_key long")
    facts = spark.createDataFrame([(1,)] * 5 + [(2,)] * 3, "book_key long")
    authors = spark.createDataFrame([(7, "Ann"), (8, "Bo")], "author_key long, author_name string")
    found = approx.approx_author_book_counts(bridge, facts, authors)
    assert {tuple(r) for r in found.collect()} == {("Ann", 2), ("Bo", 1)}
    assert re.search("LeftSemi", found._jdf.queryExecution().optimizedPlan().toString())


def test_independent_steps_run_at_the_same_time(spark):
    met = threading.Barrier(2, timeout=60)  # each step waits for the other
    assert side_by_side(spark, lambda: (met.wait(), spark.range(3).count())[1], lambda: (met.wait(), "b")[1]) == [3, "b"]


def test_words_of_a_text_are_not_moved_to_find_their_cues(spark):
    texts = text.distinct_texts(spark.createDataFrame([("Sea and storm, sea",), ("storm",), ("xyzzy",)], "description string"))
    cues = spark.createDataFrame([("sea", "voyage", 100), ("storm", "voyage", 50), ("storm", "peril", 30)], "source_word string, word string, weight long")
    found = abstracts.text_cues(texts, cues)
    moved = re.findall(r"hashpartitioning\(([^)]*)\)", found._jdf.queryExecution().executedPlan().toString())
    assert not [m for m in moved if re.search(r"text_id.*, \w*word#|^source_word#.*text_id", m)]
    unit = abstracts.CUE_WEIGHT
    assert {r.description: {w: round(c / unit, 6) for w, c in (r.cues or {}).items()} for r in found.collect()} == {
        "Sea and storm, sea": {"voyage": 75, "peril": 15}, "storm": {"voyage": 50, "peril": 30}, "xyzzy": {}}
