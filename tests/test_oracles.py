"""Jobs compared with DuckDB statements of the same results, over the smallest tables."""

from __future__ import annotations

import duckdb
import pytest

from bookmart import jobs
from bookmart.oracles import ORACLE_SQL

TABLES = ["book_records", "staged_lines", "language_labels", "sentiment_lexicon", "stop_terms", "search_requests"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_oracle(spark, small_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    expected = sorted((tuple(_norm(v) for v in row) for row in con.execute(ORACLE_SQL[name]).fetchall()), key=repr)
    df = getattr(jobs, name)(spark, small_dir)
    got = sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)
    assert got == expected
