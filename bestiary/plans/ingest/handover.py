"""Transferring a table through staged CSV files, as bulk loaders expect."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.paths import output_folder, staging_folder
from bestiary.schemas import CREATURES
from bestiary.sinks.catalog import Labels, Namespace
from bestiary.sinks.csv_export import export_csv, read_exported_csv
from bestiary.sources.tables import read_table


def csv_export_reload(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Export the wide table as CSV files and bulk-load them into a new table without data loss.

    Nulls and empty strings remain distinct, and quotes, line breaks and decimal scales are preserved. A malformed
    record fails the load, and the staged files are then kept for inspection.
    """
    catalog = Namespace(output_folder(spark, target), namespace)
    creatures_df = read_table(spark, source, CREATURES)
    return load_via_csv_staging(
        creatures_df, catalog, CREATURES.name, Labels(CREATURES.description)
    )


def load_via_csv_staging(
    df: DataFrame, catalog: Namespace, table_name: str, labels: Labels
) -> DataFrame:
    """Stage ``df`` as CSV, create or replace a table from the files, and delete them on success."""
    with staging_folder(df.sparkSession) as staging_path:
        export_csv(df, staging_path)
        return catalog.publish_table(
            table_name, read_exported_csv(staging_path, df.schema), labels
        )
