"""Ingestion jobs for CSV deliveries, the wide table, and the three source tables derived from it."""
