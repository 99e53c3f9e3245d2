"""Exact top-k vector search with coarse-to-fine pruning on segment statistics (Hwang, Han and Ahn, 2012).

For segments of n components, the squared distance between two vectors is at least the sum over the segments of
n * ((mean_a - mean_b)^2 + (std_a - std_b)^2). Both metrics decrease with distance, so this gives an upper bound on the
score. A pair advances to finer segments, and finally to exact scoring, only while it can still enter the top k.

Queries and candidates are hash-partitioned into bounded-size blocks, and each task searches one pair of blocks.
Nothing is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestiary.llm.ragged import from_lists, offsets_to_parent_indices, run_offsets
from bestiary.operators.materialize import materialize_with_aggregates

METRICS = ("inner_product", "euclidean")

_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 2048
# Bounds are computed in floating point, so they are relaxed by a margin well above the rounding error.
_TOLERANCE = 1e-9
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Null, non-finite and out-of-range components become null."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**62, F.floor(x)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    exclude_own_id: bool = True,
    block_components: int = 1 << 19,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The score is the inner
    product or the negative squared distance, with ties broken by the smaller id. Shorter vectors are zero-padded.
    Rows are dropped if the id, the vector or any component is null, or if the norm is large enough that a score
    could overflow 64 bits. Duplicate rows are treated as separate candidates or separately ranked queries. The
    result is empty if either input is empty.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    sides = [
        _filter_valid_vectors(df, 2.0**63 if metric == "inner_product" else 2.0**61)
        for df in (queries, candidates)
    ]
    width = max(1, *(stats["width"] or 0 for _, stats in sides))
    block_counts = [
        max(1, math.ceil(stats["count"] * width / block_components))
        for _, stats in sides
    ]

    def group_by_block_pair(side: int) -> DataFrame:
        block_id = F.pmod(F.xxhash64("row"), F.lit(block_counts[side]))
        other_block_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(block_counts[1 - side] - 1))
        )
        block_cols = ["query_block", "candidate_block"]
        return (
            sides[side][0]
            .select(
                "*",
                block_id.alias(block_cols[side]),
                other_block_ids.alias(block_cols[1 - side]),
            )
            .groupBy(block_cols)
        )

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        query_block = _VectorBlock(query_table, width)
        candidate_block = _VectorBlock(candidate_table.sort_by("vec_id"), width)
        query_rows, candidate_rows, scores = search_block(
            query_block, candidate_block, k, metric, exclude_own_id
        )
        columns = [
            query_table["row"].take(query_rows),
            query_block.ids[query_rows],
            candidate_block.ids[candidate_rows],
            scores,
        ]
        return pa.table(columns, ["row", "query_id", "vec_id", "score"])

    local_top_k = (
        group_by_block_pair(0)
        .cogroup(group_by_block_pair(1))
        .applyInArrow(
            search_block_pair, "row long, query_id long, vec_id long, score long"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so their distance lower-bounds the vector distance."""
    padded = np.pad(
        vectors.astype(np.float64), [(0, 0), (0, -vectors.shape[1] % length)]
    )
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


class _VectorBlock:
    """A block of vectors with coarse-to-fine statistics over segments of ..., 32, 8 and 2 components."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        components, offsets = from_lists(rows["vector"])
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = np.zeros((len(rows), width), np.int64)
        self.vectors[np.arange(width) < np.diff(offsets)[:, None]] = components
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        lengths = [
            2 * 4**level for level in range(max(1, (width - 1).bit_length() // 2))
        ]
        self.levels = [
            segment_statistics(self.vectors, length) for length in reversed(lengths)
        ]


def search_block(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    k: int,
    metric: str,
    exclude_own_id: bool,
) -> np.ndarray:
    """Return the query indices, candidate indices and scores of each query's top ``k`` matches.

    Candidates are sorted by id, so a later candidate must strictly exceed the k-th score to qualify.
    """
    results = [np.empty((3, 0), np.int64)]
    for query_start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        query_indices = np.arange(
            query_start, min(query_start + _QUERY_BATCH_SIZE, len(queries.ids))
        )
        best = results[0]
        thresholds = np.full(len(query_indices), _NO_SCORE)
        start = 0
        while start < len(candidates.ids):
            # Grow the batch size gradually, so few pairs are scored before a pruning threshold is available.
            end = min(
                start + min(start + 4 * k, _CANDIDATE_BATCH_SIZE), len(candidates.ids)
            )
            query_rows, candidate_rows = _prune_candidates(
                queries,
                query_indices,
                candidates,
                np.arange(start, end),
                thresholds,
                metric,
            )
            scores = _exact_scores(
                queries, query_rows, candidates, candidate_rows, metric
            )
            is_self_match = exclude_own_id & (
                queries.ids[query_rows] == candidates.ids[candidate_rows]
            )
            best = np.hstack(
                [
                    best,
                    np.stack([query_rows, candidate_rows, scores])[
                        :,
                        (scores > thresholds[query_rows - query_start])
                        & ~is_self_match,
                    ],
                ]
            )
            best = best[:, np.lexsort([best[1], -best[2], best[0]])]
            runs = run_offsets(best[0])
            ranks = np.arange(best.shape[1]) - runs[offsets_to_parent_indices(runs)]
            thresholds[best[0, ranks == k - 1] - query_start] = best[2, ranks == k - 1]
            best, start = best[:, ranks < k], end
        results.append(best)
    return np.hstack(results)


def _prune_candidates(
    queries: _VectorBlock,
    query_indices: np.ndarray,
    candidates: _VectorBlock,
    candidate_indices: np.ndarray,
    thresholds: np.ndarray,
    metric: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose distance lower bounds at every level still allow a score above ``thresholds``."""
    sq_norm_sums = np.add.outer(
        queries.squares[query_indices].astype(np.float64),
        candidates.squares[candidate_indices],
    )
    max_sq_dist = (
        sq_norm_sums - 2.0 * thresholds[:, None]
        if metric == "inner_product"
        else -1.0 * thresholds[:, None]
    )
    max_sq_dist, is_active = max_sq_dist + _TOLERANCE * sq_norm_sums, np.ones(
        sq_norm_sums.shape, bool
    )
    for query_stats, candidate_stats in zip(
        queries.levels, candidates.levels, strict=True
    ):
        is_active &= (
            sq_norm_sums
            - 2 * query_stats[query_indices] @ candidate_stats[candidate_indices].T
            < max_sq_dist
        )
        rows, columns = is_active.any(axis=1), is_active.any(axis=0)
        if not (rows.all() and columns.all()):
            sq_norm_sums, max_sq_dist, is_active = (
                matrix[np.ix_(rows, columns)]
                for matrix in (sq_norm_sums, max_sq_dist, is_active)
            )
            query_indices = query_indices[rows]
            candidate_indices = candidate_indices[columns]
    rows, columns = np.nonzero(is_active)
    return query_indices[rows], candidate_indices[columns]


def _exact_scores(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    found: np.ndarray,
    metric: str,
) -> np.ndarray:
    products = np.empty(len(rows), np.int64)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = np.einsum(
            "ij,ij->i", queries.vectors[rows[batch]], candidates.vectors[found[batch]]
        )
    return (
        products
        if metric == "inner_product"
        else 2 * products - queries.squares[rows] - candidates.squares[found]
    )


def _filter_valid_vectors(
    rows: DataFrame, max_sq_norm: float
) -> tuple[DataFrame, dict]:
    """Return the valid rows, each with a unique ``row`` id, along with their count and maximum dimension."""
    vectors = rows.select(
        F.col("vec_id").cast("long"),
        F.explode(F.array(F.col("vector").cast("array<long>"))),
    )
    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_valid = F.col("vec_id").isNotNull() & (sq_norm * (1 + _TOLERANCE) < max_sq_norm)
    valid_vectors = (
        vectors.toDF("vec_id", "vector")
        .where(is_valid)
        .withColumn("row", F.monotonically_increasing_id())
    )
    return materialize_with_aggregates(
        valid_vectors, count=F.count("*"), width=F.max(F.size("vector"))
    )
