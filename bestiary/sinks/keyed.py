"""Versioned tables bucketed by an integer key for efficient lookups::

    <table>/data/rows-<random>/bucket_of_200=17/part-*.parquet

Each write hashes its rows into one bucket per shuffle partition. The bucket count is encoded in the folder names,
so it can change between runs.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from bestiary.operators.joins import filter_by_keys
from bestiary.operators.materialize import Measured
from bestiary.paths import SharedPath, unique_name
from bestiary.session import get_shuffle_partitions
from bestiary.sinks.versioned import Part, VersionedTable

_BUCKET_PREFIX = "bucket_of_"
_BUCKET_FOLDER_PATTERN = re.compile(rf"{_BUCKET_PREFIX}(\d+)=\d+")


class KeyedTable(VersionedTable):
    """A table whose files are bucketed and sorted by ``key``. Duplicate and null keys are allowed."""

    def __init__(self, path: SharedPath, key: str) -> None:
        super().__init__(path)
        self.key = key
        self._listings: dict[Part, list[str]] = {}

    def rows_of(self, keys: Measured, parts: Sequence[Part]) -> DataFrame:
        """Return the rows in ``parts`` that match ``keys``, using bucket pruning.

        ``keys`` must be distinct and non-null. Unbucketed parts are scanned in full.
        """
        self._listings = {
            part: self._listings.get(part) or self.location(part).names()
            for part in parts
        }
        entries = [
            (part.folder, name)
            for part, names in self._listings.items()
            for name in names
        ]
        bucket_counts = {
            int(match[1])
            for _, name in entries
            if (match := _BUCKET_FOLDER_PATTERN.fullmatch(name))
        }
        key_buckets = self._bucket_folders(keys, sorted(bucket_counts))
        folders = [
            f"{folder}/{name}"
            for folder, name in entries
            if name in key_buckets or name.endswith(".parquet")
        ]
        return filter_by_keys(
            self.read_folders(folders, self.current().schema), keys, self.key
        )

    def _bucket_folders(self, keys: Measured, bucket_counts: list[int]) -> set[str]:
        if not (keys.count and bucket_counts):
            return set()
        bucket_ids = keys.rows.agg(
            *(F.collect_set(self._bucket(count)) for count in bucket_counts)
        ).first()
        return {
            f"{_BUCKET_PREFIX}{count}={bucket}"
            for count, ids in zip(bucket_counts, bucket_ids, strict=True)
            for bucket in ids
        }

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast("long")), F.lit(num_buckets))

    def _write(self, df: DataFrame) -> Part:
        """Write a bucketed part. Rebalancing lets Spark split a skewed bucket across several tasks and files."""
        num_buckets = get_shuffle_partitions(df.sparkSession)
        folder = unique_name("rows")
        observation = Observation()
        bucket_col = f"{_BUCKET_PREFIX}{num_buckets}"
        bucketed_df = df.withColumn(bucket_col, self._bucket(num_buckets)).hint(
            "rebalance", F.col(bucket_col)
        )
        sorted_df = bucketed_df.observe(
            observation, F.count("*").alias("rows")
        ).sortWithinPartitions(bucket_col, self.key)
        sorted_df.write.parquet((self.data / folder).uri, partitionBy=bucket_col)
        return Part(folder, observation.get["rows"])
