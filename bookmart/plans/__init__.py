"""Multi-step jobs that write the warehouse: full, silver, gold and incremental loads."""
