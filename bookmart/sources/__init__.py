"""Staged CSV parsing, landing listings and the parquet table store."""
