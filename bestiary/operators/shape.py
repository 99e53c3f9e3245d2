"""Projections and renames that raise on a missing column instead of silently ignoring it."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bestiary.functions.sql import sql_name
from bestiary.schemas import HEADER_NAMES, SchemaError

_CANONICAL_NAMES = {
    header.lower(): canonical for canonical, header in HEADER_NAMES.items()
}


def require_columns(
    rows: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> None:
    existing_columns = set(rows.columns)
    if missing := [name for name in names if name not in existing_columns]:
        raise SchemaError(f"{table_name} lacks the columns {missing}")


def project(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by their literal names, which may contain spaces and dots."""
    require_columns(rows, names)
    return (
        rows if rows.columns == list(names) else rows.selectExpr(*map(sql_name, names))
    )


def rename(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, raising ``SchemaError`` on unknown columns or duplicate output names."""
    require_columns(rows, new_names)
    names = [new_names.get(name, name) for name in rows.columns]
    if len({name.lower() for name in names}) < len(names):
        raise SchemaError(f"renaming gives a name twice: {names}")
    return rows if names == rows.columns else rows.toDF(*names)


def normalize_column_name(name: str) -> str:
    """Return the canonical column name: ``ID`` becomes ``id`` and ``Sp. Attack`` becomes ``sp_attack``."""
    return _CANONICAL_NAMES.get(name.lower(), name.lower())


def with_plain_names(rows: DataFrame) -> DataFrame:
    return rename(rows, {name: normalize_column_name(name) for name in rows.columns})


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], columns: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows. Using Arrow keeps Python workers out of the plan."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(table, schema).coalesce(1)
