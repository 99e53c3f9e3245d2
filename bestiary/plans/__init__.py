"""Batch jobs.

Every job is a function ``job(spark, source, ...)`` that returns its result as a DataFrame. ``source``
is the location of the input tables. Jobs that write output also take a ``target`` directory, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
