"""Exact skyline (Pareto frontier) of packed stat points: those not dominated by any point in their group.

A point dominated in any subset is dominated globally. Points are therefore pruned map-side, then in hash
buckets of bounded size, until they fit in one bucket. A skyline too large for that is split into Z-ordered
blocks, and each block is compared only with the blocks that could dominate one of its points.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.stat_points import is_dominated, unpack, unpacked_sql, z_order
from bestiary.operators.joins import join_on_key, lookup_join
from bestiary.operators.materialize import Measured, materialize, materialize_with_size
from bestiary.operators.ordered import with_row_number
from bestiary.session import get_shuffle_partitions
from bestiary.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BUCKET_POINTS = 50_000
_LEADER_BATCH_SIZE = 256
_COMPARISON_BATCH_SIZE = 250_000


def find_skyline_points(
    df: DataFrame, group: str, bucket_size: int = BUCKET_POINTS
) -> Measured:
    """Return the distinct non-dominated (``group``, point) pairs. ``group`` must be a non-null column."""
    points_df = df.select(group, "point")

    def prune_batch(batch: pd.DataFrame) -> pd.DataFrame:
        skylines = {
            key: _local_skyline(points.to_numpy())
            for key, points in batch.groupby(group)["point"]
        }
        return pd.concat(
            pd.DataFrame({group: key, "point": points})
            for key, points in skylines.items()
        )

    candidates = materialize_with_size(
        points_df.mapInPandas(
            lambda batches: map(prune_batch, batches), points_df.schema
        )
    )
    for iteration in itertools.count():
        num_buckets = max(1, math.ceil(candidates.count / bucket_size))
        bucketed_df = candidates.rows.withColumn(
            "bucket", F.pmod(F.hash("point", F.lit(iteration)), num_buckets)
        )
        # Buckets are small but CPU-intensive, so each gets its own task.
        partitioned_df = (
            bucketed_df.repartitionById(num_buckets, "bucket")
            if num_buckets > 1
            else bucketed_df
        )
        pruned = materialize_with_size(
            partitioned_df.groupBy(group, "bucket").applyInPandas(
                prune_batch, points_df.schema
            )
        )
        if num_buckets == 1:
            return pruned
        if pruned.count > max(bucket_size, 0.75 * candidates.count):
            return materialize_with_size(
                pruned.rows.subtract(
                    _find_dominated_across_blocks(pruned.rows, group, bucket_size // 4)
                )
            )
        candidates = pruned


def _find_dominated_across_blocks(
    points_df: DataFrame, group: str, block_size: int
) -> DataFrame:
    """Find dominated points, comparing only the block pairs whose bounding boxes allow dominance."""
    stats = unpacked_sql("point")
    dimensions = [*stats, " + ".join(stats)]
    blocks_df = materialize(
        with_row_number(
            points_df.withColumn("z", z_order("point")), [group, "z"], "position"
        )
        .groupBy(group, F.expr(f"position div {block_size} AS block"))
        .agg(
            F.collect_list("point").alias("points"),
            F.expr(
                f"array({', '.join(f'min({dimension})' for dimension in dimensions)}) AS lowest"
            ),
            F.expr(
                f"array({', '.join(f'max({dimension})' for dimension in dimensions)}) AS highest"
            ),
        )
    )
    bounds_condition = " AND ".join(
        f"highest[{index}] >= lowest[{index}]" for index in range(len(stats))
    )
    other_blocks_df = blocks_df.selectExpr(
        group, "block AS rival_block", "highest", "points AS rivals"
    )
    block_pairs_df = (
        join_on_key(
            [
                blocks_df.select(group, "block", "lowest"),
                other_blocks_df.drop("rivals"),
            ],
            group,
        )
        .where(f"{bounds_condition} AND highest[{len(stats)}] > lowest[{len(stats)}]")
        .select(group, "block", "rival_block")
        .repartition(
            get_shuffle_partitions(points_df.sparkSession), "block", "rival_block"
        )
    )
    block_pairs_df = lookup_join(
        block_pairs_df, blocks_df.select(group, "block", "points"), [group, "block"]
    )
    block_pairs_df = lookup_join(
        block_pairs_df, other_blocks_df.drop("highest"), [group, "rival_block"]
    )

    def find_dominated_in_batches(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, points, other_points in zip(
                batch[group], batch["points"], batch["rivals"], strict=True
            ):
                yield pd.DataFrame(
                    {group: key, "point": _find_dominated(points, other_points)}
                )

    return block_pairs_df.mapInPandas(find_dominated_in_batches, points_df.schema)


def _find_dominated(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the points dominated by any of ``other_points``, pre-filtering both sets by bounding box."""
    stats = unpack(points)
    other_stats = unpack(other_points)
    candidates = points[(stats <= other_stats.max(axis=0)).all(axis=1)]
    potential_dominators = other_points[(other_stats >= stats.min(axis=0)).all(axis=1)]
    return np.setdiff1d(
        candidates,
        _drop_dominated(candidates, _sort_by_total_desc(potential_dominators)),
    )


def _sort_by_total_desc(points: np.ndarray) -> np.ndarray:
    return points[np.argsort(-unpack(points).sum(axis=1))]


def _local_skyline(points: np.ndarray) -> np.ndarray:
    """Compute the skyline in memory, in batches of descending stat total.

    Dominance requires a higher total, so the top remaining points only need to be compared with each other.
    """
    remaining = _sort_by_total_desc(np.unique(points))
    skyline_batches = []
    while len(remaining):
        top_points, other_points = np.split(remaining, [_LEADER_BATCH_SIZE])
        non_dominated = _drop_dominated(top_points, top_points)
        remaining = _drop_dominated(other_points, non_dominated)
        skyline_batches.append(non_dominated)
    return np.concatenate(skyline_batches)


def _drop_dominated(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Drop the points dominated by any of ``other_points``, preserving order."""
    while len(points) and len(other_points):
        batch_size = max(1, _COMPARISON_BATCH_SIZE // len(points))
        points = points[~is_dominated(points, other_points[:batch_size])]
        other_points = other_points[batch_size:]
    return points
