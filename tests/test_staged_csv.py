"""The staged CSV reader against a character-by-character reading of the same files."""

from __future__ import annotations

import csv_reference as ref
from conftest import lines_frame

from bookmart.sources import landing, staged_csv

HEADER = "row_index,book_id,authors,original_publication_year,title,language_code,average_rating,image_url,description"
# Invented records with the awkward cases of the format, made up for this test.
ODD = "﻿" + HEADER + "\r\n" + "\r\n".join([
    '1,10,"Lee, Ann",1999.5,"Say ""hi""",eng,4.1,img,"line one',
    '',
    'line three, still quoted"',
    '2,11,A\\B,NULL,back\\slash,null,,img,""',
    '3,12,Too,Many,Fields,x,1,2,3,4',
    '4,13,Few,Fields',
    '5,x14,Bad,2000,Id,eng,4,img,d',
    '6,15,Bad,19xx,Year,eng,4,img,d',
    '7,16,Bad,2000,Rating,eng,inf,img,d',
    '8,17,Ok,-44,"Null",NULL,.5,img, Null ',
    '',
]) + "\r\n"
PLAIN = HEADER + "\n" + "9,18,Plain,2001,T,eng,3.5,img,desc\n\n"


def test_matches_reference_on_odd_files(spark):
    files = {"odd.csv": ODD, "plain.csv": PLAIN}
    lines = lines_frame(spark, files)
    rows = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    expected = ref.parse(rows)
    for block in (2, 1 << 16):
        got = staged_csv.classified(staged_csv.parsed_records(lines, block)).collect()
        got_set = {(r.file_name, r.line_no, r.record, r.reason) for r in got}
        assert got_set == {(f, n, rec, reason) for f, n, rec, _, reason in expected}
    accepted = {(r.file_name, r.line_no): r for r in staged_csv.csv_ingest(lines).collect()}
    first = accepted[("odd.csv", 2)]
    assert first.authors == "Lee, Ann" and first.title == 'Say "hi"'
    assert first.description == "line one\r\n\r\nline three, still quoted"
    assert accepted[("odd.csv", 5)].authors == "A\\B" and accepted[("odd.csv", 5)].language_code is None
    assert accepted[("odd.csv", 11)].title == "Null" and accepted[("odd.csv", 11)].average_rating == 0.5
    reasons = {r.line_no: r.reason for r in staged_csv.csv_rejects(lines).collect()}
    assert reasons == {6: "field_count", 7: "field_count", 8: "bad_value", 9: "bad_value", 10: "bad_value"}
    results = {r.file_name: (r.status, r.rows_parsed, r.rows_loaded, r.errors_seen, r.first_error_line)
               for r in staged_csv.load_file_results(lines).collect()}
    assert results == {"odd.csv": ("PARTIALLY_LOADED", 8, 3, 5, 6), "plain.csv": ("LOADED", 1, 1, 0, None)}
    headers = {r.file_name: (r.header_ok, r.has_bom, r.crlf) for r in landing.landing_header_check(lines).collect()}
    assert headers == {"odd.csv": (True, True, True), "plain.csv": (True, False, False)}
    sizes = {r.file_name: r.size_bytes for r in landing.landing_files(lines).collect()}
    assert sizes == {"odd.csv": len(ODD.encode()), "plain.csv": len(PLAIN.encode())}


def test_matches_reference_on_staged_tables(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/staged_lines.parquet")
    rows = [(r.file_name, r.line_no, r.line) for r in lines.select("file_name", "line_no", "line").collect()]
    expected = {(f, n, rec, reason) for f, n, rec, _, reason in ref.parse(rows)}
    got = staged_csv.classified(staged_csv.parsed_records(lines, 8)).collect()
    assert {(r.file_name, r.line_no, r.record, r.reason) for r in got} == expected


def test_empty_input(spark):
    lines = spark.createDataFrame([], "file_name string, line_no long, line string, stage string, modified_at timestamp")
    assert staged_csv.csv_ingest(lines).count() == 0
    assert staged_csv.load_file_results(lines).count() == 0


def test_reading_a_landing_folder(spark, tmp_path):
    # Two invented drop files written as real CSV files for this test.
    (tmp_path / "a.csv").write_bytes(ODD.encode("utf-8"))
    (tmp_path / "b.csv").write_bytes(PLAIN.encode("utf-8"))
    lines = landing.read_landing_lines(spark, str(tmp_path), stage="landing")
    got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    want = {}
    for name, text in (("a.csv", ODD), ("b.csv", PLAIN)):
        for n, line in enumerate(text[:-1].split("\n"), start=1):
            want[(name, n)] = line
    # The text source drops a byte-order mark at the start of a file.
    want[("a.csv", 1)] = want[("a.csv", 1)].lstrip("\ufeff")
    assert got == want
    accepted = staged_csv.csv_ingest(lines).count()
    assert accepted == 4
