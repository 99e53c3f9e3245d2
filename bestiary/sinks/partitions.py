"""Versioned tables partitioned by one column, with partitions that can be overwritten independently::

    <table>/data/gen=1/write=rows-<random>/part-*.parquet

A refresh writes a new subfolder in each affected partition, then commits them all atomically in one new version.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bestiary.paths import unique_name
from bestiary.sinks.versioned import Part, VersionedTable


def replace_partitions(
    table: VersionedTable,
    df: DataFrame,
    column: str,
    values: Collection[int | date] | None = None,
) -> DataFrame:
    """Overwrite the partitions in ``values`` (all by default) with ``df`` and return the full table.

    A requested partition that receives no rows is dropped from the new version. ``column`` must not contain nulls.
    """
    base_version = table.latest()
    write_id = unique_name("rows")
    observation = Observation()
    output_df = df.observe(
        observation, F.collect_set(column).alias("values")
    ).withColumn("write", F.lit(write_id))
    output_df.write.parquet(table.data.uri, "append", partitionBy=[column, "write"])

    folders = {
        value: f"{column}={value}/write={write_id}"
        for value in observation.get["values"]
    }
    row_counts = (
        table.read_folders(folders.values(), df.schema)
        .groupBy(column)
        .count()
        .collect()
    )
    parts = [Part(folders[value], row_count) for value, row_count in sorted(row_counts)]
    if base_version and values is not None:
        replaced_prefixes = tuple(f"{column}={value}/" for value in {*values, *folders})
        parts += [
            part
            for part in base_version.parts
            if not part.folder.startswith(replaced_prefixes)
        ]
    table.publish(base_version, parts, df.schema, notes={})
    return table.read()
