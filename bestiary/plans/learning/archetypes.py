"""K-means clustering on each stat's share of a creature's stat total.

MLlib's k-means uses a single initialization that depends on the input partitioning. This implementation aggregates
the points into a grid of bounded size, picks the best of several runs on that grid, and refines it on the full
data. Sums use fixed-point arithmetic, so the clusters are independent of row order.
"""

from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import base_stats, has_stats_in_range
from bestiary.operators.materialize import materialize_with_size
from bestiary.operators.shape import create_literal_df
from bestiary.paths import output_folder
from bestiary.schemas import BATTLE, STATS
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_table

CENTROIDS_TABLE = "archetype_centres"
SHARE_COLUMNS = tuple(f"{stat}_share" for stat in STATS)

# Refinement stops when at most this fraction of rows would change cluster.
CONVERGENCE_THRESHOLD = 0.005
_MOST_PASSES = 1000
# At this resolution, six shares that sum to one occupy fewer than 60,000 grid cells.
_GRID_STEPS = 16
_NUM_INITS = 10
_FIXED_POINT_SCALE = 10**14
_WEIGHTED_SUMS_SQL = ", ".join(
    f"sum(cast(bigint({share} * {_FIXED_POINT_SCALE}) AS decimal(15, 0)) * copies)"
    for share in SHARE_COLUMNS
)


def stat_archetype_clusters(
    spark: SparkSession, source: str, target: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster creatures into archetypes by each stat's share of their total, regardless of overall strength.

    Every row with stats in range gets a ``cluster_no`` and its ``distance`` from that cluster's centroid. The
    centroids and cluster sizes are saved.
    """
    valid_df = read_table(spark, source, BATTLE).where(has_stats_in_range())
    stats_df = valid_df.select("id", *STATS, base_stats().alias("base_stats"))
    shares_df = stats_df.selectExpr(
        "*", *(f"{stat} / base_stats AS {stat}_share" for stat in STATS)
    )
    points = materialize_with_size(
        shares_df.groupBy(*SHARE_COLUMNS).agg(F.count("*").alias("copies"))
    )
    prev_centroids, centroids, sizes = _refine_centroids(
        points.rows, _starting_centres(points.rows, min(clusters, points.count))
    )

    schema = f"cluster_no int, creatures bigint, {', '.join(f'{share} double' for share in SHARE_COLUMNS)}"
    summary = [
        (cluster_no, size, *centroids[cluster_no].tolist())
        for cluster_no, size in sorted(sizes.items())
    ]
    VersionedTable(output_folder(spark, target) / CENTROIDS_TABLE).replace(
        create_literal_df(spark, summary, schema)
    )
    return shares_df.withColumn(
        "cluster_no", _nearest_centroid_index(prev_centroids)
    ).select(
        *stats_df.columns,
        "cluster_no",
        F.expr(f"sqrt({_squared_distances_sql(centroids)}[cluster_no]) AS distance"),
    )


def _refine_centroids(
    points_df: DataFrame, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, dict[int, int]]:
    """Iterate to convergence and return the centroids used for assignment, the cluster means and the cluster sizes.

    An empty cluster is reinitialized at the point farthest from its nearest centroid.
    """
    centroids, sizes, _ = _run_kmeans_iteration(points_df, prev_centroids)
    for _ in range(_MOST_PASSES):
        empty_clusters = [
            cluster_no
            for cluster_no in range(len(centroids))
            if sizes and cluster_no not in sizes
        ]
        if empty_clusters:
            farthest_df = points_df.orderBy(
                _min_squared_distance(centroids[sorted(sizes)]).desc(), *SHARE_COLUMNS
            )
            centroids[empty_clusters] = farthest_df.select(*SHARE_COLUMNS).take(
                len(empty_clusters)
            )
        next_centroids, next_sizes, num_reassigned = _run_kmeans_iteration(
            points_df, centroids, prev_centroids
        )
        if not empty_clusters and num_reassigned <= CONVERGENCE_THRESHOLD * sum(
            sizes.values()
        ):
            return prev_centroids, centroids, sizes
        prev_centroids, centroids, sizes = centroids, next_centroids, next_sizes
    raise RuntimeError(f"the groups have not settled after {_MOST_PASSES} passes")


def _run_kmeans_iteration(
    points_df: DataFrame, centroids: np.ndarray, earlier: np.ndarray | None = None
) -> tuple[np.ndarray, dict[int, int], int]:
    """Return the updated cluster means, sizes and number of rows reassigned since the ``earlier`` centroids."""
    cluster_stats = (
        points_df.withColumn("cluster_no", _nearest_centroid_index(centroids))
        .withColumn(
            "earlier_no",
            (
                F.col("cluster_no")
                if earlier is None
                else _nearest_centroid_index(earlier)
            ),
        )
        .groupBy("cluster_no")
        .agg(
            F.sum("copies"),
            F.expr("sum(if(cluster_no = earlier_no, 0, copies))"),
            F.expr(f"array({_WEIGHTED_SUMS_SQL})"),
        )
        .collect()
    )
    means = centroids.copy()
    sizes = {}
    num_reassigned = 0
    for cluster_no, size, num_added, totals in cluster_stats:
        means[cluster_no] = _compute_centroid(totals, size)
        sizes[cluster_no] = size
        num_reassigned += num_added
    return means, sizes, num_reassigned


def _compute_centroid(totals: list[Decimal], size: int) -> list[float]:
    return [float(total / size / _FIXED_POINT_SCALE) for total in totals]


def _squared_distances_sql(centroids: np.ndarray) -> str:
    distances = (
        " + ".join(
            f"({share} - {coord!r}D) * ({share} - {coord!r}D)"
            for share, coord in zip(SHARE_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids.tolist()
    )
    return f"array({', '.join(distances)})"


def _nearest_centroid_index(centroids: np.ndarray) -> Column:
    distances = _squared_distances_sql(centroids)
    return F.expr(f"int(array_position({distances}, array_min({distances}))) - 1")


def _min_squared_distance(centroids: np.ndarray) -> Column:
    return F.expr(f"array_min({_squared_distances_sql(centroids)})")


def _starting_centres(points_df: DataFrame, clusters: int) -> np.ndarray:
    """Return initial centroids from the best of several k-means++ runs on the grid cell means.

    With fewer cells than clusters, centroids are duplicated and the extra clusters start empty.
    """
    cell = F.array(*(F.floor(F.col(share) * _GRID_STEPS) for share in SHARE_COLUMNS))
    cells = sorted(
        points_df.groupBy(cell)
        .agg(F.sum("copies"), F.expr(f"array({_WEIGHTED_SUMS_SQL})"))
        .collect()
    )
    if not cells:
        return np.zeros((1, len(SHARE_COLUMNS)))
    means = np.array([_compute_centroid(totals, size) for _, size, totals in cells])
    weights = np.array([row[1] for row in cells])
    runs = [
        _fit_weighted_kmeans(means, weights, min(clusters, len(cells)), seed)
        for seed in range(_NUM_INITS)
    ]
    return np.resize(
        min(runs, key=lambda run: run[0])[1], (clusters, len(SHARE_COLUMNS))
    )


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    initial_indices = []
    sampling_weights = weights
    for _ in range(clusters):
        initial_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[initial_indices]).min(
            axis=1
        )
    centroids, labels = points[initial_indices], None
    for _ in range(_MOST_PASSES):
        labels, prev_labels = squared_distances(centroids).argmin(axis=1), labels
        if np.array_equal(labels, prev_labels):
            break
        for label in np.unique(labels):
            centroids[label] = np.average(
                points[labels == label], axis=0, weights=weights[labels == label]
            )
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids
