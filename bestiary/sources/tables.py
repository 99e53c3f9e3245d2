"""Read declared tables by name.

A source location is either ``catalog:<namespace>`` or a folder. Within a folder, a table is either a Parquet file
or folder named ``<name>.parquet``, or a versioned table ``<name>`` published by another job.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from bestiary.functions.sql import sql_name
from bestiary.operators.shape import (
    normalize_column_name,
    project,
    require_columns,
    with_plain_names,
)
from bestiary.paths import SharedPath
from bestiary.schemas import REFRESH_SOURCES, DeclaredTable, SchemaError
from bestiary.session import run_concurrently
from bestiary.sinks.catalog import BUCKETED_PARTS, SPLIT_PROPERTY, get_table_properties
from bestiary.sinks.versioned import VersionedTable

CATALOG_PREFIX = "catalog:"


def get_catalog_name(source: str, table: DeclaredTable) -> str | None:
    """Return the table's qualified catalog name, or None if ``source`` is a folder."""
    if not str(source).startswith(CATALOG_PREFIX):
        return None
    return sql_name(*source.removeprefix(CATALOG_PREFIX).split("."), table.name)


def list_table_files(
    spark: SparkSession, source: str, table: DeclaredTable
) -> list[SharedPath]:
    """List the Parquet files or folders of a table stored in the ``source`` folder."""
    folder = SharedPath(spark, source)
    if (parquet_path := folder / f"{table.name}.parquet").exists():
        return [parquet_path]
    versioned_table = VersionedTable(folder / table.name)
    return [versioned_table.location(part) for part in versioned_table.current().parts]


def read_unchecked(spark: SparkSession, source: str, table: DeclaredTable) -> DataFrame:
    """Read a table without validating its schema or normalizing its column names."""
    if name := get_catalog_name(source, table):
        return spark.table(name)
    paths = list_table_files(spark, source, table)
    rows = spark.read.parquet(*map(str, paths))
    if partition_columns := paths[0].partition_columns():
        # Spark infers partition column types from folder names, so override them with the declared types.
        declared_types = {
            name: table.types.get(normalize_column_name(name))
            for name in partition_columns
        }
        fields = [
            StructField(field.name, declared_types.get(field.name) or field.dataType)
            for field in rows.schema
        ]
        return spark.read.schema(StructType(fields)).parquet(*map(str, paths))
    return rows


def conform(
    rows: DataFrame, table: DeclaredTable, keep_extra: bool = False
) -> DataFrame:
    """Rename and reorder columns to match the declared schema. Raises on missing columns or type mismatches."""
    rows = with_plain_names(rows)
    require_columns(rows, table.columns, table.name)
    actual_types = dict(rows.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {dtype.simpleString()}"
        for name, dtype in table.types.items()
        if actual_types[name] != dtype.simpleString()
    ]
    if mismatches:
        raise SchemaError(
            f"{table.name} departs from its declared schema: {'; '.join(mismatches)}"
        )
    return project(
        rows,
        table.columns
        + [name for name in actual_types if keep_extra and name not in table.types],
    )


def resolve_column_names(rows: DataFrame, table: DeclaredTable) -> list[str]:
    """Validate the schema and return each declared column's original name in ``rows``."""
    original_names = {normalize_column_name(name): name for name in rows.columns}
    return [original_names[name] for name in conform(rows, table).columns]


def read_table(
    spark: SparkSession, source: str, table: DeclaredTable, keep_extra: bool = False
) -> DataFrame:
    """Read a declared table and validate its schema. With ``keep_extra``, undeclared columns are kept at the end."""
    return conform(read_unchecked(spark, source, table), table, keep_extra)


def read_refresh_sources(
    spark: SparkSession, source: str, keep_extra: bool = False
) -> list[DataFrame]:
    """Return the base, battle and reproduction tables, in that order."""
    return run_concurrently(
        spark,
        *(
            partial(read_table, spark, source, table, keep_extra)
            for table in REFRESH_SOURCES
        ),
    )


def read_joinable_parts(spark: SparkSession, source: str) -> list[list[DataFrame]]:
    """Read the three raw sources in parts with disjoint ids: bucketed and remaining rows, or else a single part."""
    names = [get_catalog_name(source, table) for table in REFRESH_SOURCES]
    splits = {
        name and get_table_properties(spark, name).get(SPLIT_PROPERTY) for name in names
    }
    suffixes = BUCKETED_PARTS if len(splits) == 1 and splits.pop() else [""]
    parts = [
        [replace(table, name=table.name + suffix) for table in REFRESH_SOURCES]
        for suffix in suffixes
    ]
    return [
        run_concurrently(
            spark, *(partial(read_unchecked, spark, source, table) for table in part)
        )
        for part in parts
    ]
