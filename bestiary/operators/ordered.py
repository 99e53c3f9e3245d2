"""Ordered window functions for groups too large for a single task.

A Spark window sorts each group in one task. Here the rows are range-partitioned into evenly sized blocks
instead, so a large group spans many blocks. A function runs within each block, then over one summary
per block, and the two results are combined, as in a parallel prefix scan. The blocks are checkpointed,
because range boundaries are sampled and both passes must see the same ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bestiary.functions.sql import sql_array
from bestiary.operators.joins import lookup_join, null_safe_join
from bestiary.operators.materialize import (
    Measured,
    materialize_with_aggregates,
    materialize_with_size,
)
from bestiary.operators.skew import find_hot_keys, is_hot_sql
from bestiary.session import get_shuffle_partitions

Order = Sequence[Column | str]
# A function with the signature of ``scan``.
Scanner = Callable[..., DataFrame]

_BLOCK = "_block"
_SEQUENCE = "_sequence"
_ORIGIN = "_origin"
_WHOLE = "_whole"

# Spark computes range boundaries by collecting a sample of the sort keys. With many partitions and a key as wide
# as the row, the default sample would reach gigabytes, so it is capped at roughly this many values.
_MAX_SAMPLED_VALUES = 5_000_000
_SAMPLE_SIZE_CONF_KEY = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
# ``monotonically_increasing_id`` stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


@dataclass(frozen=True)
class Scan:
    """A window function in a form that can be evaluated block by block.

    value: the input expression.
    over: the window function, applied to the rows of each block and again to the block summaries.
    summarise: the aggregate that reduces a block's values to its summary.
    combine: merges a row's within-block and cross-block results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> Scan:
    """Build a scan for the sum over the group's strictly preceding rows, excluding ties with the current row."""

    def over(column: Column, window: WindowSpec) -> Column:
        peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        return F.sum(column).over(window) - F.sum(column).over(peer_window)

    return Scan(
        F.zeroifnull(value),
        over,
        F.sum,
        lambda in_block, cross_block: in_block + F.zeroifnull(cross_block),
    )


def max_before(column: str) -> Scan:
    """Build a scan for the maximum over the group's preceding rows."""
    return Scan(
        F.col(column),
        lambda value, window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.max,
        F.greatest,
    )


def group_sum(value: Column | str) -> Scan:
    """Build a scan for the sum over the whole group."""
    return _make_group_scan(F.zeroifnull(value), F.sum)


def group_max(column: str) -> Scan:
    """Build a scan for the maximum over the whole group."""
    return _make_group_scan(F.col(column), F.max)


def lag_row(*columns: str) -> Scan:
    """Build a scan for the previous row's ``columns`` as a struct, null on the group's first row."""
    return Scan(
        F.struct(*columns),
        lambda column, window: F.lag(column).over(window),
        lambda column: F.max_by(column, _SEQUENCE),
        F.coalesce,
    )


def lead_row(*columns: str) -> Scan:
    """Build a scan for the next row's ``columns`` as a struct, null on the group's last row."""
    return Scan(
        F.struct(*columns),
        lambda column, window: F.lead(column).over(window),
        lambda column: F.min_by(column, _SEQUENCE),
        F.coalesce,
    )


def scan(
    rows: DataFrame, group: Sequence[str], order: Order, /, **scans: Scan
) -> DataFrame:
    """Add one column per scan, evaluated over each ``group`` in ``order``.

    Rows with equal group and sort keys share a block, so pre-aggregate heavily repeated keys first::

        scan(builds, ["asset_id"], ["finished_at", "event_id"], before=lag_row("row_count"))
    """
    if not group:
        return scan(rows.withColumn(_WHOLE, F.lit(0)), [_WHOLE], order, **scans).drop(
            _WHOLE
        )
    return _scan_blocks(None, rows, group, order, **scans)


def scan_aggregated(
    aggregated_df: DataFrame, group: Sequence[str], order: Order, /, **sums: Scan
) -> Measured:
    """Run ``scan`` for sums over pre-aggregated rows, which are often few regardless of table size.

    Input small enough to broadcast uses a regular window; larger input is scanned in blocks.
    """
    if not group:
        scanned = scan_aggregated(
            aggregated_df.withColumn(_WHOLE, F.lit(0)), [_WHOLE], order, **sums
        )
        return replace(scanned, rows=scanned.rows.drop(_WHOLE))
    materialized = materialize_with_size(aggregated_df)
    scanner = _scan_whole_groups if materialized.is_small else scan
    return replace(materialized, rows=scanner(materialized.rows, group, order, **sums))


def scan_groups(
    rows: DataFrame,
    group: Sequence[str],
    func: Callable[[DataFrame, Scanner], DataFrame],
) -> DataFrame:
    """Apply ``func(rows, scan)`` to grouped data in which a few groups may be heavily skewed.

    Non-skewed groups are shuffled once and use regular windows for ``scan``, however often ``func`` calls it.
    Only groups with hot keys incur the cost of range partitioning into blocks.
    """
    hot_keys = find_hot_keys([rows], group)
    if not hot_keys:
        return func(rows.repartition(*group), _scan_whole_groups)
    is_hot = F.expr(is_hot_sql(group, hot_keys))
    non_skewed_df = func(rows.where(~is_hot).repartition(*group), _scan_whole_groups)
    num_blocks = min(
        sum(key.salts for key in hot_keys), get_shuffle_partitions(rows.sparkSession)
    )
    return non_skewed_df.unionByName(
        func(rows.where(is_hot), partial(_scan_blocks, num_blocks))
    )


def with_row_number(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Number the rows 1 to n in ``order``, with one shuffle. Tied rows get consecutive numbers.

    The result is range-partitioned and sorted in that order. The input partition id is the last sort key,
    so even a large run of exact duplicates is split into several blocks. These compress to almost nothing and
    adaptive query execution (AQE) would coalesce them again, so the block count is fixed.
    """
    df = rows.withColumn(_ORIGIN, F.spark_partition_id())
    num_blocks = get_shuffle_partitions(rows.sparkSession)
    # Block sizes are collected during materialization. With more bins than blocks, the histogram is exact.
    block_sizes = F.histogram_numeric(_BLOCK, F.lit(num_blocks + 1))
    blocks_df, metrics = _range_partition(
        df, [*order, _ORIGIN], num_blocks, sizes=block_sizes
    )

    offsets, next_row_number = [0] * num_blocks, 1
    for block, size in sorted(
        (int(block), int(size)) for block, size in metrics["sizes"] or []
    ):
        offsets[block] = next_row_number - (block << _ROW_BITS)
        next_row_number += size
    row_number = F.expr(f"{_SEQUENCE} + {sql_array(offsets, 'bigint')}[{_BLOCK}]")
    return blocks_df.withColumn(name, row_number).drop(_ORIGIN, _BLOCK, _SEQUENCE)


def renumber_per_group(
    df: DataFrame, group: Sequence[str], row_number_col: str, name: str
) -> DataFrame:
    """Convert global row numbers to 1-based numbers per group. The global order must begin with ``group``."""
    group_starts_df = df.groupBy(*group).agg(F.min(row_number_col).alias("_start"))
    group_row_number = F.col(row_number_col) - F.col("_start") + 1
    return (
        lookup_join(df, group_starts_df, group)
        .withColumn(name, group_row_number)
        .drop("_start")
    )


def _make_group_scan(value: Column, aggregate: Callable[[Column], Column]) -> Scan:
    def over(column: Column, window: WindowSpec) -> Column:
        return aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return Scan(
        value,
        over,
        aggregate,
        lambda in_block, cross_block: F.coalesce(cross_block, in_block),
    )


def _scan_whole_groups(
    rows: DataFrame, group: Sequence[str], order: Order, /, **scans: Scan
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumns(
        {name: spec.over(spec.value, window) for name, spec in scans.items()}
    )


def _scan_blocks(
    count: int | None,
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    /,
    **scans: Scan,
) -> DataFrame:
    blocks_df, metrics = _range_partition(
        rows, [*group, *order], count, last_block=F.max(_BLOCK)
    )
    count = (metrics["last_block"] or 0) + 1
    partitioned_df = blocks_df.repartitionById(count, _BLOCK)
    if count == 1:
        return _scan_whole_groups(
            partitioned_df, [_BLOCK, *group], order, **scans
        ).drop(_BLOCK, _SEQUENCE)

    # Only a block's first and last groups can span blocks, so at most two rows per block are broadcast.
    cross_block_window = Window.partitionBy(*group).orderBy(_BLOCK)
    cross_block_df = (
        blocks_df.groupBy(_BLOCK, *group)
        .agg(*(spec.summarise(spec.value).alias(name) for name, spec in scans.items()))
        .select(
            _BLOCK,
            *group,
            F.count("*").over(Window.partitionBy(*group)).alias("_spanned"),
            *(
                spec.over(F.col(name), cross_block_window).alias(f"_across_{name}")
                for name, spec in scans.items()
            ),
        )
        .where("_spanned > 1")
    )
    block_window = Window.partitionBy(_BLOCK, *group).orderBy(*order)
    results = {
        name: spec.combine(
            spec.over(spec.value, block_window), F.col(f"_across_{name}")
        )
        for name, spec in scans.items()
    }
    return (
        null_safe_join(
            partitioned_df, F.broadcast(cross_block_df), [_BLOCK, *group], "left"
        )
        .withColumns(results)
        .drop(
            _SEQUENCE, *(name for name in cross_block_df.columns if name not in group)
        )
    )


def _range_partition(
    rows: DataFrame, order: Order, count: int | None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize sorted, numbered blocks and compute ``aggregates``. AQE chooses ``count`` if it is None."""
    partitioned_df = (
        rows.repartitionByRange(count, *order)
        if count
        else rows.repartitionByRange(*order)
    )
    position_columns = {
        _BLOCK: F.spark_partition_id(),
        _SEQUENCE: F.monotonically_increasing_id(),
    }
    numbered_df = partitioned_df.sortWithinPartitions(*order).withColumns(
        position_columns
    )

    spark = rows.sparkSession
    max_sample_size = max(
        1,
        _MAX_SAMPLED_VALUES // (len(order) * (count or get_shuffle_partitions(spark))),
    )
    if max_sample_size < int(spark.conf.get(_SAMPLE_SIZE_CONF_KEY)):
        spark.conf.set(_SAMPLE_SIZE_CONF_KEY, str(max_sample_size))
    return materialize_with_aggregates(numbered_df, **aggregates)
