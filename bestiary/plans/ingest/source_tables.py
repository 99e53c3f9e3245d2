"""Setting up the three source tables for the refresh."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators.shape import project, stack
from bestiary.operators.skew import find_hot_keys
from bestiary.paths import SharedPath, output_folder
from bestiary.schemas import (
    BASE,
    CREATURES,
    FULL_BATTLE,
    REFRESH_SOURCES,
    REPRO,
    SchemaError,
)
from bestiary.session import run_concurrently
from bestiary.sinks.catalog import BucketSpec, Labels, Namespace
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_refresh_sources, read_table

SLICES = {"base": BASE, "battle": FULL_BATTLE, "repro": REPRO}


def slice_wide_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split the wide table by column into the base, battle and reproduction tables that the refresh reads.

    Each table contains the id column and every row. Returns the union of the three output tables, tagged with
    ``slice_name``.
    """
    slice_dfs = write_slices(
        read_table(spark, source, CREATURES), output_folder(spark, target)
    )
    return stack(
        df.select(F.lit(name).alias("slice_name"), "*")
        for name, df in zip(SLICES, slice_dfs, strict=True)
    )


def register_source_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    namespace: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Copy the three sources into a catalog namespace with their labels, and list the registered tables.

    If ``buckets`` is set, they are bucketed by id so that every refresh from ``catalog:<namespace>`` joins them
    without a shuffle. Null and hot keys are stored outside the buckets and joined separately.
    """
    catalog = Namespace(output_folder(spark, target), namespace)
    copy_sources(catalog, source, buckets)
    return stack(_describe_table(catalog, table.name) for table in REFRESH_SOURCES)


def write_slices(wide_df: DataFrame, folder: SharedPath) -> list[DataFrame]:
    """Write the three slices, each from a column-pruned scan. Nothing is written if any column is missing."""
    writes = [
        partial(
            VersionedTable(folder / table.name).replace, project(wide_df, table.columns)
        )
        for table in SLICES.values()
    ]
    return run_concurrently(folder.spark, *writes)


def copy_sources(catalog: Namespace, source: str, buckets: int | None = None) -> None:
    """Publish the three sources to ``catalog``. Nothing is written if any has a missing or undeclared column."""
    source_dfs = read_refresh_sources(catalog.spark, source, keep_extra=True)
    writes = []
    non_null_id_dfs = [df.where("id IS NOT NULL") for df in source_dfs]
    bucket_spec = (
        BucketSpec("id", buckets, find_hot_keys(non_null_id_dfs, ["id"]))
        if buckets
        else None
    )
    for table, df in zip(SLICES.values(), source_dfs, strict=True):
        if undeclared := [name for name in df.columns if name not in table.types]:
            raise SchemaError(f"{table.name} has the undeclared columns {undeclared}")
        writes.append(
            partial(
                catalog.publish_table,
                table.name,
                df,
                Labels(table.description),
                bucket_spec,
            )
        )
    run_concurrently(catalog.spark, *writes)


def _describe_table(catalog: Namespace, table_name: str) -> DataFrame:
    df = catalog.read(table_name)
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(",".join(df.columns)).alias("column_list"),
        *catalog.label_columns(table_name),
    )
