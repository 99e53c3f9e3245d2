"""Exact k-nearest-neighbour search over packed stat points.

Space is partitioned into cells with roughly equal point counts. A query point's own cell provides a search radius
guaranteed to contain enough neighbours. Only the cells intersecting that radius are searched, and their results
are merged. The work per point doesn't grow with the number of points, and no candidate is missed.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from bestiary.functions.stat_points import unpack
from bestiary.operators.joins import lookup_join
from bestiary.operators.kdtree import KdTree
from bestiary.operators.materialize import Measured, materialize, materialize_with_size
from bestiary.session import get_shuffle_partitions
from bestiary.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Target number of points per task. MOST_CELLS bounds the tree and its sample; oversized cells are sharded.
CELL_POINTS = 250_000
MOST_CELLS = 50_000
_MIN_CELL_POINTS = 2_000
_SAMPLES_PER_CELL = 100
_LEAF_POINTS = 256
_QUERY_BATCH_SIZE = 50_000
_UNBOUNDED = np.iinfo(np.int32).max


def find_nearest_neighbours(
    df: DataFrame, k: int, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Return (id, place, neighbour_id, distance) for the ``k`` nearest other IDs of each unique (id, point).

    Distance ties are broken by the lower ID. ``df`` is read twice.
    """
    # IDs at the same point share one search, which fetches an extra neighbour because each ID excludes itself.
    # Only a point's lowest IDs can appear in any result, and Spark selects those in each task before the shuffle.
    wanted = k + 1
    ranked = df.withColumn(
        "nth", F.row_number().over(Window.partitionBy("point").orderBy("id"))
    )
    candidates = materialize_with_size(
        ranked.where(F.col("nth") <= wanted).select("id", "point")
    )
    cell_tree = _plan_cells(candidates, wanted, cell_points)
    num_shards = 1 + candidates.count // (MOST_CELLS * cell_points)

    @F.pandas_udf("int")
    def assign_cell(points: pd.Series) -> pd.Series:
        return pd.Series(cell_tree.locate(unpack(points)))

    def route_queries(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        points = np.unique(cell_pdf["point"])
        radii = _CellIndex(cell_pdf, wanted).safe_radii(unpack(points))
        query_idx, cell_ids = cell_tree.reach(unpack(points), radii)
        return pd.DataFrame(
            {"cell": cell_ids, "point": points[query_idx], "radius": radii[query_idx]}
        )

    def search_cell(query_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        if query_pdf.empty or cell_pdf.empty:
            return pd.DataFrame()
        index = _CellIndex(cell_pdf, wanted)
        starts = range(0, len(query_pdf), _QUERY_BATCH_SIZE)
        return pd.concat(
            index.nearest(query_pdf.iloc[start : start + _QUERY_BATCH_SIZE])
            for start in starts
        )

    def group_by_shard(
        points: DataFrame, shard_col: str, *replica_cols: str
    ) -> GroupedData:
        """Group by cell and shard, hashing points into ``shard_col`` and replicating them over ``replica_cols``."""
        sharded = points.withColumn(
            shard_col, F.expr(f"int(pmod(xxhash64(point), {num_shards}))")
        )
        sharded = sharded.selectExpr(
            "*",
            *(
                f"explode(sequence(0, {num_shards - 1})) AS {name}"
                for name in replica_cols
            ),
        )
        all_shard_cols = sorted([shard_col, *replica_cols])
        partition_id = reduce(
            lambda acc, name: acc * num_shards + F.col(name),
            all_shard_cols,
            F.col("cell"),
        )
        num_partitions = cell_tree.leaf_count * num_shards ** len(all_shard_cols)
        return (
            sharded.withColumn("task", partition_id)
            .repartitionById(num_partitions, "task")
            .groupBy("task")
        )

    points_with_cell = materialize(
        candidates.rows.withColumn("cell", assign_cell("point"))
    )
    queries = group_by_shard(points_with_cell, "home").applyInPandas(
        route_queries, "cell int, point bigint, radius int"
    )
    nearest = (
        group_by_shard(queries, "party", "home")
        .cogroup(group_by_shard(points_with_cell, "home", "party"))
        .applyInPandas(search_cell, "point bigint, squared int, neighbour_id bigint")
        .groupBy("point")
        .agg(
            F.slice(
                F.sort_array(F.collect_list(F.struct("squared", "neighbour_id"))),
                1,
                wanted,
            ).alias("nearest")
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["neighbour_id"] != F.col("id")),
        1,
        k,
    )
    return (
        lookup_join(df, nearest, ["point"])
        .select("id", F.posexplode(neighbours).alias("place", "other"))
        .selectExpr(
            "id",
            "place + 1 AS place",
            "other.neighbour_id",
            "sqrt(other.squared) AS distance",
        )
    )


def _plan_cells(candidates: Measured, wanted: int, cell_points: int) -> KdTree:
    """Fit cell boundaries to a bounded sample. They affect only load balancing, not the result."""
    parallelism = min(
        get_shuffle_partitions(candidates.rows.sparkSession),
        candidates.count // _MIN_CELL_POINTS,
    )
    num_cells = min(max(parallelism, 1 + candidates.count // cell_points), MOST_CELLS)
    fraction = min(1.0, num_cells * _SAMPLES_PER_CELL / max(candidates.count, 1))
    sample = unpack(
        candidates.rows.select("point")
        .sample(fraction, seed=0)
        .toArrow()["point"]
        .to_numpy()
    )
    return KdTree.fit(sample, most=int(1.4 * len(sample) / num_cells), fewest=wanted)


class _CellIndex:
    """A k-d tree index of one cell's points, with leaves small enough for brute-force search. Radii are squared."""

    def __init__(self, cell_pdf: pd.DataFrame, wanted: int) -> None:
        self.ids = cell_pdf["id"].to_numpy()
        self.stats = unpack(cell_pdf["point"])
        self.wanted = wanted
        self.tree = KdTree.fit(self.stats, most=_LEAF_POINTS, fewest=wanted)
        self.members = dict(
            _group_by_leaf(np.arange(len(self.ids)), self.tree.locate(self.stats))
        )

    def safe_radii(self, stats: np.ndarray) -> np.ndarray:
        """Return a search radius for each query point that covers at least ``wanted`` points in its own leaf."""
        radii = np.full(len(stats), _UNBOUNDED)
        if len(self.ids) >= self.wanted:
            for leaf, rows in _group_by_leaf(
                np.arange(len(stats)), self.tree.locate(stats)
            ):
                radii[rows] = np.partition(
                    self._squared(stats[rows], leaf), self.wanted - 1
                )[:, self.wanted - 1]
        return radii

    def nearest(self, query_pdf: pd.DataFrame) -> pd.DataFrame:
        """Return the nearest indexed points within each query point's radius."""
        points = query_pdf["point"].to_numpy()
        stats = unpack(points)
        radii = np.minimum(query_pdf["radius"].to_numpy(), self.safe_radii(stats))
        hits = []
        for leaf, rows in _group_by_leaf(*self.tree.reach(stats, radii)):
            sq_dists = self._squared(stats[rows], leaf)
            query_idx, hit_idx = np.nonzero(sq_dists <= radii[rows, None])
            hits.append(
                (
                    points[rows[query_idx]],
                    sq_dists[query_idx, hit_idx],
                    self.ids[self.members[leaf][hit_idx]],
                )
            )
        hits_pdf = pd.DataFrame(
            np.hstack(hits).T, columns=["point", "squared", "neighbour_id"]
        )
        return (
            hits_pdf.sort_values(["squared", "neighbour_id"])
            .groupby("point")
            .head(self.wanted)
        )

    def _squared(self, stats: np.ndarray, leaf: int) -> np.ndarray:
        """Return squared distances to a leaf's points. They stay below 2^24, so 32-bit floats are exact."""
        x = stats.astype(np.float32)
        y = self.stats[self.members[leaf]].astype(np.float32)
        return (
            (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T
        ).astype(np.int32)


def _group_by_leaf(
    rows: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(leaves)
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    return zip(unique_leaves, np.split(rows[order], starts[1:]), strict=True)
