"""Incremental reads of the change feed files that a job hasn't applied yet.

Progress is tracked as a list of files rather than a watermark, so every file is processed regardless of
when it arrives or which timestamps it contains.
"""

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.schemas import CHANGES
from bestiary.sources.tables import conform, read_unchecked

APPLIED_FILES = "applied_files"


def read_unapplied_changes(
    spark: SparkSession, source: str, applied_file_ids: Sequence[int]
) -> DataFrame:
    """Read changes with their ``file_id``, skipping already applied files without opening them.

    A rewritten file gets a new id. A view has no file metadata, so all its rows are treated as new on
    every run; this is safe because applying a change is idempotent.
    """
    raw_df = read_unchecked(spark, source, CHANGES)
    try:
        metadata = raw_df.metadataColumn("_metadata")
        file_id = F.xxhash64(
            metadata.file_path, metadata.file_size, metadata.file_modification_time
        )
    except AnalysisException:
        file_id = F.xxhash64(F.lit(uuid.uuid4().hex))
    pending_df = raw_df.withColumn("file_id", file_id).where(
        f"NOT {file_filter_sql(applied_file_ids)}"
    )
    return conform(pending_df, CHANGES, keep_extra=True).select(
        *CHANGES.columns, "file_id"
    )


def file_filter_sql(file_ids: Sequence[int]) -> str:
    return (
        f"file_id IN ({', '.join(f'{file_id}L' for file_id in file_ids)})"
        if file_ids
        else "false"
    )
