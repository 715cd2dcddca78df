"""Book-catalogue warehouse on Spark.

Bronze CSV ingestion, a silver star schema with insert-only incremental
maintenance, gold aggregates and reports, lexical text enrichment and BM25
search, all expressed as DataFrame jobs.

Subpackages:
    functions  Column expressions (rounding, labels, tokens, author lists).
    sources    Staged CSV parsing, landing listings and the table store.
    operators  DataFrame -> DataFrame building blocks (silver, gold, text, ...).
    plans      Multi-step jobs that write tables (full and incremental loads).
    streaming  Structured Streaming versions of the ingest and serving jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
