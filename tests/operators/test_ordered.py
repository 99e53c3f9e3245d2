import math
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bestiary.operators.materialize import materialize
from bestiary.operators.ordered import (
    lead_row,
    group_max,
    group_sum,
    lag_row,
    scan,
    scan_groups,
    scan_aggregated,
    sum_before,
    with_row_number,
)
from bestiary.operators.ranking import with_ordinal_rank, with_shared_rank
from bestiary.session import HOT_KEY_ROWS_SETTING, session_settings
from tests.builders import make_df
from tests.comparison import assert_same_rows, largest_task_share, get_query_plan
from tests.faults import inject_task_failures

VALUES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.5, 1.5, 1.5, 1.5, 2.0, -3.0]


def make_events_df(spark, count=400):
    """Return a DataFrame with one hot group, a null group, many small groups and many ties in ``value``."""
    random = Random(count)
    rows = [
        (
            id,
            random.choice([5, None, random.randrange(40)]),
            random.choice([None, 1, 2, 30]),
            random.choice(VALUES),
        )
        for id in range(count)
    ]
    random.shuffle(rows)
    return make_df(spark, rows, "id bigint, kind bigint, amount bigint, value double")


def apply_all_scans(df, group_cols, scan_fn=scan):
    return scan_fn(
        df,
        group_cols,
        ["id"],
        earlier=sum_before("amount"),
        total=group_sum("amount"),
        highest=group_max("amount"),
        before=lag_row("amount"),
        after=lead_row("id", "amount"),
    )


def apply_reference_windows(df, group_cols):
    group_window = Window.partitionBy(*group_cols)
    amount = F.zeroifnull("amount")
    ordered_window = group_window.orderBy("id")
    return df.withColumns(
        {
            "earlier": F.sum(amount).over(ordered_window) - amount,
            "total": F.sum(amount).over(group_window),
            "highest": F.max("amount").over(group_window),
            "before": F.lag(F.struct("amount")).over(ordered_window),
            "after": F.lead(F.struct("id", "amount")).over(ordered_window),
        }
    )


def cast_rows_to_string(df):
    return df.select(F.struct("*").cast("string").alias("row"))


@pytest.mark.parametrize("group", [[], ["kind"]])
@pytest.mark.parametrize("count", [0, 1, 400])
def test_scans_match_native_window_functions(any_spark, group, count):
    df = make_events_df(any_spark, count)
    assert_same_rows(
        cast_rows_to_string(apply_all_scans(df, group)),
        cast_rows_to_string(apply_reference_windows(df, group)),
    )


def test_scan_groups_matches_native_windows_for_hot_and_regular_groups(any_spark):
    df = make_events_df(any_spark)
    scanned_df = scan_groups(
        df,
        ["kind"],
        lambda subset_df, scan_fn: apply_all_scans(subset_df, ["kind"], scan_fn),
    )
    assert_same_rows(
        cast_rows_to_string(scanned_df),
        cast_rows_to_string(apply_reference_windows(df, ["kind"])),
    )


def test_sum_before_excludes_tied_rows(any_spark):
    aggregated_df = make_df(
        any_spark, [(3, 1), (2, 10), (2, 100), (1, 1000)], "value int, amount int"
    )
    summed_df = scan_aggregated(
        aggregated_df, [], [F.desc("value")], ahead=sum_before("amount")
    ).rows
    assert dict(summed_df.select("amount", "ahead").collect()) == {
        1: 0,
        10: 1,
        100: 1,
        1000: 111,
    }


@pytest.mark.parametrize("group", [[], ["kind"]])
@pytest.mark.parametrize("nulls", ["first", "last", "unranked"])
def test_ranks_match_native_window_functions(any_spark, nulls, group):
    df = make_events_df(any_spark)
    value = F.col("value")
    ranked_df = with_ordinal_rank(df, value, ["amount", "id"], "ordinal", nulls, group)
    ranked_df = with_shared_rank(ranked_df, value, ["value"], "shared", nulls, group)

    descending = (
        value.desc_nulls_first() if nulls == "first" else value.desc_nulls_last()
    )
    is_ranked = value.isNotNull() | F.lit(nulls != "unranked")
    window = Window.partitionBy(*group)
    ordinal_rank = (
        F.row_number()
        .over(window.orderBy(descending, F.asc_nulls_last("amount"), "id"))
        .cast("bigint")
    )
    shared_rank = F.rank().over(window.orderBy(descending)).cast("bigint")
    expected_cols = {
        "ordinal": F.when(is_ranked, ordinal_rank),
        "shared": F.when(is_ranked, shared_rank),
    }
    assert_same_rows(ranked_df, df.withColumns(expected_cols))
    assert "SinglePartition" not in get_query_plan(ranked_df)


@pytest.mark.parametrize(
    ("rare_every", "kind"), [(10, "double"), (10, "string"), (1, "double")]
)
def test_shared_rank_shuffles_only_rows_with_rare_values(spark, rare_every, kind):
    value_expr = f"cast(if(id % {rare_every} = 0, id + 100, nullif(id % 7, 0)) AS {kind}) AS value"
    df = spark.range(8000, numPartitions=4).selectExpr(
        "id", "id div 2000 AS origin", value_expr
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        ranked_df = materialize(
            with_shared_rank(df, F.col("value"), ["value"], "shared")
        )
    shared_rank = (
        F.rank().over(Window.orderBy(F.desc_nulls_first("value"))).cast("bigint")
    )
    assert_same_rows(ranked_df, df.withColumn("shared", shared_rank))
    partition_stats = (
        ranked_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_distinct("origin"))
        .collect()
    )
    assert (
        sum(size for _, size, num_origins in partition_stats if num_origins > 1)
        == 8000 // rare_every
    )


def test_row_numbers_and_scans_tolerate_task_failures(spark_at_scale):
    df = make_events_df(spark_at_scale)
    assert (
        with_row_number(inject_task_failures(df), ["id"], "place")
        .where("place != id + 1")
        .isEmpty()
    )
    assert_same_rows(
        cast_rows_to_string(apply_all_scans(inject_task_failures(df), ["kind"])),
        cast_rows_to_string(apply_reference_windows(df, ["kind"])),
    )


def test_row_numbering_is_consecutive_and_balanced_with_many_duplicates(any_spark):
    df = any_spark.range(48_000, numPartitions=24).selectExpr(
        "if(id % 2 = 0, 500, id) AS value"
    )
    numbered_df = with_row_number(df, ["value"], "place")
    assert numbered_df.toArrow()["place"].to_pylist() == list(range(1, 48_001))
    assert largest_task_share(numbered_df) < 0.2


def test_hot_group_scan_is_split_across_tasks(spark_at_scale):
    df = spark_at_scale.range(48_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS kind", "1L AS amount"
    )
    with session_settings(spark_at_scale, {HOT_KEY_ROWS_SETTING: "1000"}):
        scanned_df = scan_groups(
            df,
            ["kind"],
            lambda subset_df, scan_fn: apply_all_scans(subset_df, ["kind"], scan_fn),
        )
    assert largest_task_share(scanned_df) < 0.15


@pytest.mark.parametrize(
    ("partitions", "count"), [(1, 50), (60, 0), (60, 7), (60, 5000)]
)
def test_row_numbers_are_exact_with_many_few_or_empty_partitions(
    spark, partitions, count
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        numbered_df = with_row_number(spark.range(count), [F.desc("id")], "place")
    assert dict(numbered_df.collect()) == {id: count - id for id in range(count)}
