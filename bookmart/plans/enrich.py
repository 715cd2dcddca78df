"""Bronze enrichment jobs: rewrite bronze with sentiment and summary columns.

Parquet tables cannot be updated in place, so the enriched bronze is
written as a new version of the table and the old version stays readable
while the job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bookmart.operators.enrichment import Enricher, add_enrichment_columns, enrichment_coverage
from bookmart.schemas import RAW_TABLE
from bookmart.sources.store import Warehouse


def _store(wh: Warehouse, enriched: DataFrame) -> DataFrame:
    """Write the new bronze, then how much of it has both values; returns the stored bronze."""
    stored = wh.replace(RAW_TABLE, enriched)
    wh.replace("enrichment_coverage", enrichment_coverage(stored), "audit")
    return stored


def enrichment_job(wh: Warehouse, lexicon: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Add the two columns if missing and set them on every described row; returns the new bronze."""
    return _store(wh, Enricher(lexicon, stop_terms).enrich(add_enrichment_columns(wh.read(RAW_TABLE))))


def fill_missing(wh: Warehouse, lexicon: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Enrich only described rows whose values are still NULL, then rewrite bronze."""
    return _store(wh, Enricher(lexicon, stop_terms).fill_missing(add_enrichment_columns(wh.read(RAW_TABLE))))
