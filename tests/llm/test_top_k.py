import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bestiary.llm import top_k as search
from bestiary.llm.top_k import METRICS, quantize, segment_statistics, top_k
from bestiary.operators.shape import create_literal_df
from tests.llm.corpus import sort_rows, with_clashing_columns


def vectors(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "vec_id long, vector array<long>"),
        "score",
        "rank",
    )


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int, metric: str
) -> list[tuple]:
    def score(left: list[int], right: list[int]) -> int:
        dot_product = sum(x * y for x, y in zip(left, right, strict=False))
        return (
            dot_product
            if metric == "inner_product"
            else 2 * dot_product - sum(x * x for x in left + right)
        )

    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(results)


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize(
    ("spread", "block_components"), [(1, 1 << 19), (100, 2000), (2 * 10**8, 9000)]
)
def test_top_k_matches_brute_force(spark, metric, spread, block_components):
    rng = np.random.default_rng(0)
    rows = list(enumerate(rng.integers(-spread, spread + 1, (600, 19)).tolist()))
    rows += [(1000 + n, rows[0][1]) for n in range(300)] + [
        rows[10],
        (-10, []),
        (-20, [0] * 19),
        (-30, [3, -1]),
    ]
    invalid_rows = [
        (None, rows[0][1]),
        (2000, None),
        (2010, [1, None]),
        (2020, [2**32] * 19),
    ]
    vectors_df = vectors(spark, rows + invalid_rows)
    result_df = top_k(
        vectors_df.where("vec_id % 10 = 0"),
        vectors_df,
        5,
        metric,
        block_components=block_components,
    )
    assert sort_rows(result_df.collect()) == brute_force_top_k(
        [row for row in rows if row[0] % 10 == 0], rows, 5, metric
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    two_row_df = vectors(spark, [(1, [1]), (2, [-3])])
    empty_df = vectors(spark, [])
    assert sort_rows(top_k(two_row_df, two_row_df, 5).collect()) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert top_k(two_row_df, two_row_df, 5, exclude_own_id=False).count() == 4
    assert (
        top_k(empty_df, two_row_df, 5).collect()
        == top_k(two_row_df, empty_df, 5).collect()
        == []
    )


def test_finer_segments_give_tighter_lower_bounds():
    pairs = np.random.default_rng(0).integers(-50, 50, (2, 500, 64))
    bounds = [
        np.subtract(*(segment_statistics(side, length) for side in pairs))
        for length in (32, 8, 2, 1)
    ]
    assert (np.diff([(bound**2).sum(axis=1) for bound in bounds], axis=0) >= 0).all()
    assert (bounds[-1] ** 2).sum(axis=1) == pytest.approx(
        ((pairs[0] - pairs[1]) ** 2).sum(axis=1)
    )


@pytest.mark.parametrize("metric", METRICS)
def test_bounds_prune_most_candidates_on_clustered_vectors(monkeypatch, metric):
    rng = np.random.default_rng(0)
    scored_counts = []
    original_exact_scores = search._exact_scores
    points = rng.integers(-99, 99, (50, 64))[
        rng.integers(50, size=10_000)
    ] + rng.integers(-9, 9, (10_000, 64))
    table = pa.table({"vec_id": np.arange(len(points)), "vector": points.tolist()})
    monkeypatch.setattr(
        search,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[1]))
        or original_exact_scores(*args),
    )
    search.search_block(
        search._VectorBlock(table[:100], 64),
        search._VectorBlock(table, 64),
        5,
        metric,
        True,
    )
    assert sum(scored_counts) < 0.1 * 100 * len(points)


def test_quantize_rounds_down_and_returns_null_for_invalid_values(spark):
    values = F.expr(
        "array(0.999D, -0.001D, double('nan'), double('-inf'), NULL, 1e30D)"
    )
    assert spark.range(1).select(quantize(values, 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
        None,
    ]
