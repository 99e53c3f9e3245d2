"""Exact descending ranks, computed without sorting a whole table or group in one task."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.functions.sql import sql_name
from bestiary.operators.joins import join_with_counts
from bestiary.operators.ordered import (
    renumber_per_group,
    scan_aggregated,
    sum_before,
    with_row_number,
)

# Null values rank "first" or "last", or get a null rank without affecting other ranks ("unranked").
Nulls = Literal["first", "last", "unranked"]

_VALUE = "_ranked_value"


def with_ordinal_rank(
    df: DataFrame,
    value: Column,
    tiebreakers: Sequence[str],
    name: str,
    nulls: Nulls = "unranked",
    group: Sequence[str] = (),
) -> DataFrame:
    """Rank each ``group`` like SQL ``ROW_NUMBER``. Equal values are ordered by ``tiebreakers``, nulls last."""
    order = [
        *group,
        _descending_order(nulls),
        *(F.asc_nulls_last(sql_name(column)) for column in tiebreakers),
    ]
    numbered_df = with_row_number(df.withColumn(_VALUE, value), order, name)
    if group:
        numbered_df = renumber_per_group(numbered_df, group, name, name)
    return numbered_df.withColumn(name, _mask_null_ranks(F.col(name), nulls)).drop(
        _VALUE
    )


def with_shared_rank(
    df: DataFrame,
    value: Column,
    input_columns: Sequence[str],
    name: str,
    nulls: Nulls = "first",
    group: Sequence[str] = (),
) -> DataFrame:
    """Rank each ``group`` like SQL ``RANK``: tied rows share a rank and leave a gap after it.

    ``input_columns`` are the columns that ``value`` is computed from. Only their distinct combinations are
    evaluated and sorted; the ranks are then joined back, so ``df`` is read several times.
    """
    keys = [*group, *input_columns]
    counts_df = (
        df.groupBy(*keys).agg(F.count("*").alias("_rows")).withColumn(_VALUE, value)
    )
    cumulative_counts = scan_aggregated(
        counts_df, group, [_descending_order(nulls)], _ahead=sum_before("_rows")
    )
    ranks = cumulative_counts.select(
        *keys, "_rows", _mask_null_ranks(F.col("_ahead") + 1, nulls).alias(name)
    )
    return join_with_counts(df, ranks, keys, "_rows")


def _descending_order(nulls: Nulls) -> Column:
    return {
        "first": F.desc_nulls_first,
        "last": F.desc_nulls_last,
        "unranked": F.desc_nulls_last,
    }[nulls](_VALUE)


def _mask_null_ranks(rank: Column, nulls: Nulls) -> Column:
    return F.when(F.col(_VALUE).isNotNull(), rank) if nulls == "unranked" else rank
