"""Compare estimates with exact results, on edge-case rows and on tables large enough to exercise the sketches."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from bestiary.expected import expand_sql
from bestiary.plans.estimates.sampling import sample_sources_by_id
from bestiary.plans.estimates.sketches import (
    QUANTILE_LEVELS,
    approx_bmi_rank,
    approx_changed_creatures,
    approx_metric_quantiles,
)
from bestiary.schemas import REFRESH_SOURCES
from bestiary.sources.tables import read_table
from tests.builders import add_creatures, make_creature
from tests.comparison import assert_same_rows, rows_of, run_sql


@pytest.fixture(params=["odd", "given", "empty"])
def source(request, odd_source, data_dir, empty_source):
    return {"odd": odd_source, "given": str(data_dir / "sf0.1"), "empty": empty_source}[
        request.param
    ]


def compute_exact_results(query, source):
    return [
        tuple(row.values()) for row in run_sql(expand_sql(query), source).to_pylist()
    ]


def test_approx_ranks_are_within_tolerance_and_preserve_order(spark, source):
    result_df = approx_bmi_rank(spark, source)
    assert_same_rows(
        result_df.select("id", "bmi"),
        run_sql(expand_sql("SELECT id, ${_bmi} AS bmi FROM raw_base"), source),
    )
    assert result_df.where("(bmi IS NULL) != (rank_estimate IS NULL)").isEmpty()

    ranked = np.array(
        rows_of(result_df.dropna(subset="bmi").selectExpr("-bmi", "rank_estimate"))
    ).reshape(-1, 2)
    values, estimates = ranked.T
    min_ranks = np.searchsorted(values, values) + 1
    max_ranks = np.searchsorted(values, values, side="right")
    tolerance = math.ceil(0.001 * len(values))
    assert np.all(
        (np.maximum(min_ranks - tolerance, 1) <= estimates)
        & (estimates <= np.minimum(max_ranks + tolerance, len(values)))
    )
    assert np.all(np.diff(estimates) >= 0)
    assert np.array_equal(estimates[min_ranks - 1], estimates)


def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, source
):
    groups = defaultdict(list)
    for type_1, *values in compute_exact_results(
        "SELECT type_1, ${_bmi}, ${_base_stats}, ${_hatch_time} FROM raw_creatures",
        source,
    ):
        for metric, value in zip(("bmi", "base_stats", "egg_hatch_time"), values):
            if value is not None:
                groups[type_1, metric].append(float(value))

    estimates = rows_of(approx_metric_quantiles(spark, source))
    assert Counter((row[:2], row[2]) for row in estimates) == Counter(
        product(groups, QUANTILE_LEVELS)
    )
    for type_1, metric, level, count, estimate in estimates:
        values = sorted(groups[type_1, metric])
        tolerance = 0.005 * count + 1
        min_rank = values.index(estimate) + 1
        assert count == len(values)
        assert (
            min_rank - tolerance
            <= level * count
            <= min_rank + values.count(estimate) - 1 + tolerance
        )


def test_approx_distinct_changed_id_counts_are_within_three_percent(spark, source):
    ids_by_day = defaultdict(set)
    changes_by_day = defaultdict(set)
    changes = compute_exact_results(
        "SELECT changed_at::DATE, id, change_id FROM creature_changes WHERE id IS NOT NULL",
        source,
    )
    for day, id, change_id in changes:
        ids_by_day[day].add(id)
        changes_by_day[day].add(change_id)

    estimates = rows_of(approx_changed_creatures(spark, source))
    assert [row[:2] for row in estimates] == [
        (day, len(changes_by_day[day])) for day in sorted(ids_by_day)
    ]
    for day, _, daily_estimate, weekly_estimate in estimates:
        trailing_week_ids = set().union(
            *(ids_by_day.get(day - timedelta(days_ago), ()) for days_ago in range(7))
        )
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(ids_by_day[day]), len(trailing_week_ids)), rel=0.03
        )


def test_sample_keeps_all_rows_for_ten_percent_of_ids_per_generation(
    any_spark, source, target
):
    generation_by_id = dict(
        compute_exact_results(
            "SELECT id, min(gen) FROM raw_base WHERE id IS NOT NULL GROUP BY id", source
        )
    )
    result_df = sample_sources_by_id(any_spark, source, target.uri)
    result_rows = rows_of(result_df)

    assert all(generation_by_id[id] == gen for id, gen, *_ in result_rows)
    expected_sizes = {
        gen: math.ceil(size / 10)
        for gen, size in Counter(generation_by_id.values()).items()
    }
    assert Counter(gen for _, gen, *_ in result_rows) == expected_sizes
    for column_index, table in enumerate(REFRESH_SOURCES, start=2):
        sampled_df = read_table(any_spark, target.uri, table)
        assert_same_rows(
            sampled_df,
            read_table(any_spark, source, table).join(result_df, "id", "semi"),
        )
        assert dict(sampled_df.groupBy("id").count().collect()) == {
            row[0]: row[column_index] for row in result_rows if row[column_index]
        }


def test_sample_is_unbiased_and_depends_only_on_seed(spark, spark_at_scale, inbox):
    rows = [make_creature(id) for id in range(6000)]
    source = add_creatures(inbox / "forwards", rows)
    reversed_source = add_creatures(inbox / "backwards", rows[::-1])
    sampled_ids = rows_of(sample_sources_by_id(spark, source), "id")
    assert 0.4 < sum(id < 3000 for (id,) in sampled_ids) / len(sampled_ids) < 0.6
    assert (
        rows_of(sample_sources_by_id(spark_at_scale, reversed_source), "id")
        == sampled_ids
    )
    assert rows_of(sample_sources_by_id(spark, source, seed=1), "id") != sampled_ids
