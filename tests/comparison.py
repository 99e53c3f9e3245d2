"""Helpers for comparing actual and expected results, ignoring row order."""

import io
import math
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators.materialize import materialize
from bestiary.paths import SharedPath
from bestiary.schemas import DECLARED_TABLES
from bestiary.sinks.versioned import VersionedTable


def run_sql(statement: str, source: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a source folder and return the result."""
    with duckdb.connect() as connection:
        for table in DECLARED_TABLES:
            path = Path(source) / f"{table.name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return connection.sql(statement).to_arrow_table()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing doubles with a small relative tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        cells = zip(actual.schema.names, actual_row, expected_row, strict=True)
        mismatches = {name: pair for name, *pair in cells if not _values_match(*pair)}
        assert not mismatches, f"{mismatches} in the row that begins {actual_row[:3]}"
    assert actual.num_rows == expected.num_rows


def stored(folder: SharedPath, table_name: str) -> DataFrame:
    """Read a table that a job has published in ``folder``."""
    return VersionedTable(folder / table_name).read()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the final stage's largest partition."""
    partition_sizes = [
        size
        for _, size in materialize(df).groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle write records of the Spark jobs triggered by ``action``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [
            _sort_key(value, precision) for precision in (9, 17) for value in row
        ],
    )


def _sort_key(value: object, precision: int) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.{precision}g}"))
    return (1, repr(value) if isinstance(value, list | dict) else value)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
