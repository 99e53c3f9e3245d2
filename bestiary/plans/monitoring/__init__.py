"""Monitoring jobs over refresh run metadata: schemas, row counts, gaps and lineage."""
