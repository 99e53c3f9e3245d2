"""Test the nearest-neighbour and skyline operators against brute-force implementations."""

import numpy as np
import pandas as pd
import pytest

from bestiary.functions.stat_points import pack_stats
from bestiary.operators.neighbours import find_nearest_neighbours
from bestiary.operators.skyline import find_skyline_points
from bestiary.schemas import STATS
from tests.builders import make_df
from tests.comparison import rows_of


def generate_point_cloud(shape, count):
    random = np.random.default_rng(count)
    stats = random.integers(1, 256, (count, 6))
    if shape == "copies":
        stats[::3] = stats[:1]
    if shape == "ties":
        stats = random.choice([1, 2, 255], (count, 6))
    if shape == "trade_off":
        stats[:, 3:] = np.clip(
            256 - stats[:, :3] + random.integers(-25, 25, (count, 3)), 1, 255
        )
    return stats


def make_points_df(spark, stats):
    pdf = pd.DataFrame(stats, columns=STATS).assign(
        id=np.arange(len(stats)) - 3, gen=np.arange(len(stats)) % 2
    )
    df = make_df(
        spark,
        pdf.to_numpy().tolist(),
        ", ".join(f"{name} bigint" for name in pdf.columns),
    )
    return df.select("id", "gen", pack_stats().alias("point"))


@pytest.mark.parametrize(
    ("shape", "count"),
    [
        ("even", 0),
        ("even", 1),
        ("even", 4),
        ("even", 1500),
        ("copies", 900),
        ("ties", 1200),
    ],
)
@pytest.mark.parametrize("most_cells", [50_000, 2])
def test_nearest_neighbours_are_exact_across_cells_and_shards(
    spark, monkeypatch, shape, count, most_cells
):
    monkeypatch.setattr("bestiary.operators.neighbours.MOST_CELLS", most_cells)
    stats = generate_point_cloud(shape, count)
    squared_distances = ((stats[:, None] - stats) ** 2).sum(axis=2)
    expected = []
    for i in range(count):
        neighbours = [
            j for j in np.argsort(squared_distances[i], kind="stable")[:6] if j != i
        ][:5]
        expected += [
            (i - 3, rank, j - 3, np.sqrt(squared_distances[i, j]))
            for rank, j in enumerate(neighbours, 1)
        ]

    actual_df = find_nearest_neighbours(
        make_points_df(spark, stats).select("id", "point"), 5, cell_points=300
    )
    assert rows_of(actual_df) == expected


@pytest.mark.parametrize("bucket_points", [100, 50_000])
@pytest.mark.parametrize("shape", ["even", "copies", "ties", "trade_off"])
def test_skyline_is_exact_with_single_or_multiple_buckets(spark, shape, bucket_points):
    stats = generate_point_cloud(shape, 900)
    same_group = np.equal.outer(np.arange(900) % 2, np.arange(900) % 2)
    is_dominated = (
        (stats >= stats[:, None]).all(axis=2)
        & (stats > stats[:, None]).any(axis=2)
        & same_group
    ).any(axis=1)

    points_df = make_points_df(spark, stats)
    skyline_df = find_skyline_points(points_df, "gen", bucket_points).rows
    assert rows_of(points_df.join(skyline_df, ["gen", "point"]), "id") == [
        (i - 3,) for i in np.flatnonzero(~is_dominated)
    ]
