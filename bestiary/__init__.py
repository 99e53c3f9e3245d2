"""Spark jobs that load, refresh, validate and analyse a creature catalogue."""

__version__ = "0.1.0"
