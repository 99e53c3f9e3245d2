"""Batch jobs over the change feed: upserts, incremental refresh, history and backfill."""
