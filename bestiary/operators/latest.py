"""Operators that select the latest rows per key and upsert them into existing state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestiary.functions.sql import sql_identifiers
from bestiary.operators.joins import lookup_join
from bestiary.operators.materialize import Measured
from bestiary.operators.shape import project


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, treating nulls as oldest.

    Map-side partial aggregation means a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.expr(
        f"max_by(struct({sql_identifiers(value_cols)}), struct({sql_identifiers(order_by)})) AS _winner"
    )
    return project(
        df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*"), df.columns
    )


def latest_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the latest ``n`` rows for each key according to ``order_by``, with a ``recency`` rank (1 is latest).

    Spark applies the limit within each task before the shuffle, and again after it.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return df.withColumn("recency", F.row_number().over(newest_first)).where(
        F.col("recency") <= n
    )


def upsert_latest(
    state: DataFrame, updates: Measured, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``state``, keeping only the latest row from either side for each updated key.

    State rows with a null ``order_by`` have never been updated: their keys may be duplicated or null, and any
    update replaces them. If the updated keys can be broadcast, rows with other keys aren't shuffled; otherwise
    every row is shuffled once.
    """
    update_keys = updates.select(key)
    was_updated = F.col(order_by[0]).isNotNull()
    if update_keys.is_small:
        passthrough = state
        candidates = lookup_join(state.where(was_updated), update_keys, [key], "semi")
    else:
        passthrough = state.where(~was_updated)
        candidates = state.where(was_updated)
    latest = latest_per_key(candidates.unionByName(updates.rows), [key], order_by)
    return lookup_join(passthrough, update_keys, [key], "anti").unionByName(latest)


def filter_newer_updates(
    updates: DataFrame, existing: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the ``updates`` that are new or newer than the ``existing`` row. Both must have one row per key."""
    joined = updates.join(
        existing.select(key, F.struct(*order_by).alias("_held")), key, "left"
    )
    return project(
        joined.where(F.col("_held").isNull() | (F.struct(*order_by) > F.col("_held"))),
        updates.columns,
    )
