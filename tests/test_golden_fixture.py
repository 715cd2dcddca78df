"""A hand-worked catalogue: loads, star schema, gold tables, reports and searches."""

from __future__ import annotations

import pytest
from conftest import lines_frame

from bookmart.operators import reports
from bookmart.operators.enrichment import enrichment_coverage
from bookmart.plans import loads
from bookmart.plans.enrich import enrichment_job

# Invented books, authors and links, made up for this test.
HEADER = "row_index,book_id,authors,original_publication_year,title,language_code,average_rating,image_url,description"
BASE = HEADER + '''
0,1,"Ann Lee, Bo Park",1997.0,Ember School,eng,4.40,img/1.jpg,Young wizards learn magic. A wonderful fantasy adventure.
1,2,Ann Lee,1997.0,"Ember School, Part ""Two""",eng,4.20,img/2.jpg,"The magic fades.
A terrible war begins."
2,3,"Ann Lee, Ann Lee, ",1999.0,Letters,en-US,3.70,img/3.jpg,A tender story of love and romance.
3,4,Old Poet,-725.0,The Siege,gre,3.90,img/4.jpg,A history of brutal battles and military ruin.
4,5,"Cy Dunn, Jr.",2000.0,Turn,xx,3.00,img/5.jpg,NULL
5,6,Bo Park,,Undated,,4.80,img/6.jpg,null
6,7,,1900.0,Anonymous,fre,,img/7.jpg,""
7,oops,Nobody,2001.0,Bad id,eng,4.00,img/8.jpg,Rejected.
8,9,Nobody,2001.0
'''
INCREMENT = HEADER + '''
0,50001,"New Writer, Ann Lee",2023.0,Fresh,jpn,4.50,img/9.jpg,A joyful new adventure.
1,50002,New Writer,1850.0,Found,ita,4.10,img/10.jpg,A sad old romance.
2,3,Ann Lee,1999.0,Letters,en-US,1.00,img/3.jpg,A tender story of love and romance.
'''
LABELS = [("eng", "English"), ("en-US", "English (US)"), ("fre", "French"), ("gre", "Greek"), ("ita", "Italian"),
          ("jpn", "Japanese")]


@pytest.fixture()
def labels(spark):
    return spark.createDataFrame(LABELS, "language_code string, language_name string")


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_full_load_counts(spark, warehouse, labels):
    out = counts(loads.full_load(warehouse, lines_frame(spark, {"base.csv": BASE}), labels))
    assert out == {
        "raw_books": 7, "dim_language": 5, "dim_publication_year": 5, "dim_book": 7, "dim_author": 5,
        "bridge_book_author": 8, "fact_book_ratings": 7, "gold_author_performance": 5,
        "gold_language_summary": 5, "gold_publication_trends": 5, "gold_decade_summary": 4,
    }
    rejects = {(r.line_no, r.reason) for r in warehouse.read("csv_rejects", "audit").collect()}
    assert rejects == {(10, "bad_value"), (11, "field_count")}


def test_gold_values(spark, warehouse, labels):
    loads.full_load(warehouse, lines_frame(spark, {"base.csv": BASE}), labels)
    authors = {r.author_name: tuple(r)[2:] for r in warehouse.read("gold_author_performance").collect()}
    assert authors == {
        "Ann Lee": (3, 4.10, 3.70, 4.40, 0.70, 1997, 1999, 2),
        "Bo Park": (2, 4.60, 4.40, 4.80, 0.40, 1997, 1997, 0),
        "Cy Dunn": (1, 3.00, 3.00, 3.00, 0.00, 2000, 2000, 0),
        "Jr.": (1, 3.00, 3.00, 3.00, 0.00, 2000, 2000, 0),
        "Old Poet": (1, 3.90, 3.90, 3.90, 0.00, -725, -725, 0),
    }
    langs = {r.language_code: tuple(r)[2:] for r in warehouse.read("gold_language_summary").collect()}
    assert langs == {
        "en-US": ("English (US)", 1, 3.70, 3.70, 3.70, None, -0.30),
        "eng": ("English", 2, 4.30, 4.20, 4.40, 0.14, 0.30),
        "fre": ("French", 1, None, None, None, None, None),
        "gre": ("Greek", 1, 3.90, 3.90, 3.90, None, -0.10),
        "xx": ("xx", 1, 3.00, 3.00, 3.00, None, -1.00),
    }
    decades = {(r.decade, r.century): tuple(r)[2:] for r in warehouse.read("gold_decade_summary").collect()}
    assert decades == {
        ("-730s", "BC"): (1, 3.90, 3.90, 3.90),
        ("1900s", "20th"): (1, None, None, None),
        ("1990s", "20th"): (3, 4.00, 3.70, 4.40),
        ("2000s", "21st"): (1, 3.00, 3.00, 3.00),
    }
    top = reports.top_authors(warehouse.read("gold_author_performance")).collect()
    assert [r.author_name for r in top] == ["Ann Lee"]
    best = reports.best_decades(warehouse.read("gold_publication_trends")).collect()
    assert [r.decade for r in best] == ["1990s", "-730s", "2000s", "1900s"]


def test_increment_and_replay(spark, warehouse, labels):
    base = lines_frame(spark, {"base.csv": BASE})
    loads.full_load(warehouse, base, labels)
    keys_before = {r.book_key: r.book_id for r in warehouse.read("dim_book").collect()}
    inc = lines_frame(spark, {"book_incremental.csv": INCREMENT})
    out = counts(loads.incremental_load(warehouse, inc, labels, "inc1", min_book_id=50001, stop_after="dim_book"))
    out = counts(loads.incremental_load(warehouse, inc, labels, "inc1", min_book_id=50001))
    again = counts(loads.incremental_load(warehouse, inc, labels, "inc1", min_book_id=50001))
    assert out == again
    assert out["raw_books"] == 10
    assert {k: out[k] for k in ["dim_language", "dim_publication_year", "dim_book", "dim_author",
                                "bridge_book_author", "fact_book_ratings"]} == {
        "dim_language": 7, "dim_publication_year": 7, "dim_book": 9, "dim_author": 6,
        "bridge_book_author": 11, "fact_book_ratings": 9}
    assert out["gold_author_performance"] == 6 and out["gold_decade_summary"] == 6
    keys_after = {r.book_key: r.book_id for r in warehouse.read("dim_book").collect()}
    assert all(keys_after[k] == v for k, v in keys_before.items())
    # The increment's short labelling rules: ita stays ita, 1850 is 20th.
    assert {r.language_code: r.language_name for r in warehouse.read("dim_language").collect()}["ita"] == "ita"
    years = {r.publication_year: r.century for r in warehouse.read("dim_publication_year").collect()}
    assert years[1850] == "20th" and years[2023] == "21st"
    # A second load of the same file under a new load id adds nothing to bronze.
    counts(loads.incremental_load(warehouse, inc, labels, "inc2", min_book_id=50001))
    assert warehouse.read("raw_books").count() == 10
