"""Structured Streaming jobs: file ingest, enrichment, author gold and search."""
