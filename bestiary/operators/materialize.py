"""Reliable checkpoints, with optional metrics collected during the write."""

import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from bestiary.functions.sql import sql_name
from bestiary.paths import shared_folder, staging_folder
from bestiary.session import get_broadcast_threshold

# Size of a fixed-width value, or of the pointer to a variable-width one, including its share of row overhead.
_VALUE_BYTES = 12
_WIDE_DECIMAL_BYTES = 16

# A function that materializes a DataFrame and returns the stored result.
Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Measured:
    """A DataFrame with upper bounds on its row count and size, measured from the data rather than estimated.

    ``content_bytes`` is the total size of its variable-width values, such as strings and arrays, if known.
    """

    rows: DataFrame
    count: int
    content_bytes: float = math.inf
    figures: dict[str, Any] = field(default_factory=dict)

    def select(self, *columns: Column | str) -> "Measured":
        """Select existing columns or numeric expressions derived from them, keeping the measured bounds."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column | str) -> "Measured":
        """Filter the rows, re-measuring the result unless the input is already small enough to broadcast."""
        filtered = self.rows.where(condition)
        return (
            replace(self, rows=filtered)
            if self.is_small
            else materialize_with_size(filtered)
        )

    @property
    def size_bytes(self) -> float:
        schema = self.rows.schema
        return self.count * _fixed_bytes(schema) + (
            self.content_bytes if _variable_sizes_sql("", schema) else 0
        )

    @property
    def is_small(self) -> bool:
        """Whether the rows fit under the session's broadcast threshold, and therefore in a single task."""
        return self.size_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    @property
    def broadcast_rows(self) -> int:
        """The number of rows guaranteed to fit under the session's broadcast threshold, whichever are selected."""
        available_bytes = (
            get_broadcast_threshold(self.rows.sparkSession)
            - replace(self, count=0).size_bytes
        )
        return int(max(available_bytes, 0) // _fixed_bytes(self.rows.schema))


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so the result is computed once and survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def shared_store() -> Store:
    """Return a thread-safe ``materialize`` that reuses its first result. All callers must pass the same rows."""
    lock, materialized = Lock(), None

    def materialize_once(rows: DataFrame) -> DataFrame:
        nonlocal materialized
        with lock:
            if materialized is None:
                materialized = materialize(rows)
            return materialized

    return materialize_once


def materialize_with_aggregates(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute named aggregates over them in the same pass.

    The aggregates are observed in the job's final stage, where Spark counts each task once even if it is retried.
    """
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get


def materialize_with_size(rows: DataFrame, **aggregates: Column) -> Measured:
    """Materialize ``rows`` and measure their count and size. Any ``aggregates`` are returned in ``figures``."""
    content_bytes = F.expr(
        f"sum({' + '.join(['0L', *_variable_sizes_sql('', rows.schema)])})"
    )
    materialized, metrics = materialize_with_aggregates(
        rows, count=F.count("*"), content=content_bytes, **aggregates
    )
    return Measured(
        materialized, metrics.pop("count"), metrics.pop("content") or 0, metrics
    )


def reset_size_estimate(table: Measured) -> Measured:
    """Reset the planner's size estimate by writing the rows to Parquet and reading them back.

    A checkpoint inherits the planner's estimate, and a join multiplies the estimates of its inputs. In a loop of
    self-joins the estimate's digit count doubles every iteration, until the arithmetic itself stalls planning.
    """
    spark = table.rows.sparkSession
    with staging_folder(spark) as folder:
        table.rows.write.parquet(folder.uri)
        return replace(
            table,
            rows=materialize(spark.read.schema(table.rows.schema).parquet(folder.uri)),
        )


def _fixed_bytes(dtype: DataType) -> int:
    if isinstance(dtype, StructType):
        return _VALUE_BYTES + sum(_fixed_bytes(child.dataType) for child in dtype)
    is_wide_decimal = isinstance(dtype, DecimalType) and dtype.precision > 18
    return _VALUE_BYTES + (_WIDE_DECIMAL_BYTES if is_wide_decimal else 0)


def _variable_sizes_sql(expr: str, dtype: DataType) -> list[str]:
    """Return SQL for the size of each variable-width part of ``expr``. Pass an empty ``expr`` for the whole row."""
    if isinstance(dtype, StringType | BinaryType):
        return [f"coalesce(octet_length({expr}), 0)"]
    if isinstance(dtype, StructType):
        children = {
            ".".join(filter(None, [expr, sql_name(child.name)])): child.dataType
            for child in dtype
        }
        return [
            size for child in children.items() for size in _variable_sizes_sql(*child)
        ]
    if isinstance(dtype, ArrayType):
        item_size = " + ".join(
            [
                str(_fixed_bytes(dtype.elementType)),
                *_variable_sizes_sql("item", dtype.elementType),
            ]
        )
        return [
            f"coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0)"
        ]
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _variable_sizes_sql(f"map_entries({expr})", ArrayType(entry_type))
    return []
