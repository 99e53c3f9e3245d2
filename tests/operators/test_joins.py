from random import Random

import pytest
from pyspark.sql import functions as F

from bestiary.operators.joins import (
    join_on_key,
    lookup_join,
    null_safe_join,
    filter_by_keys,
)
from bestiary.operators.materialize import materialize_with_size
from bestiary.operators.skew import find_hot_keys, with_salt
from bestiary.schemas import SchemaError
from bestiary.session import HOT_KEY_ROWS_SETTING, session_settings
from tests.builders import make_df
from tests.comparison import (
    assert_same_rows,
    largest_task_share,
    get_query_plan,
    rows_of,
)
from tests.faults import inject_task_failures


def make_keyed_df(spark, seed, value_col, hot_rows):
    random = Random(seed)
    keys = [random.choice([None, *range(30)]) for _ in range(50)] + [7] * hot_rows
    return make_df(
        spark,
        [(key, random.randrange(9)) for key in keys],
        f"id bigint, `{value_col}` int",
    )


def make_skewed_df(spark, num_rows=60_000):
    """Return a DataFrame in which a third of the rows are exact duplicates of a single row."""
    return spark.range(num_rows, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "'same' AS text"
    )


@pytest.mark.parametrize("hot_rows", [(0, 0, 0), (90, 0, 0), (0, 0, 90), (25, 12, 6)])
def test_join_on_key_matches_inner_join(any_spark, hot_rows):
    first_df, second_df, third_df = (
        make_keyed_df(any_spark, seed, f"Sp. {seed}", num_rows)
        for seed, num_rows in enumerate(hot_rows)
    )
    assert_same_rows(
        join_on_key([first_df, second_df, third_df]),
        first_df.join(second_df, "id").join(third_df, "id"),
    )


def test_salted_join_tolerates_task_failures(spark_at_scale):
    left_df = make_keyed_df(spark_at_scale, 0, "a", 90)
    right_df = make_keyed_df(spark_at_scale, 1, "b", 9)
    assert_same_rows(
        join_on_key([inject_task_failures(left_df), inject_task_failures(right_df)]),
        left_df.join(right_df, "id"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_is_null_safe(any_spark, how):
    df = make_keyed_df(any_spark, 0, "a", 90).unionByName(
        any_spark.range(40).selectExpr("bigint(NULL) AS id", "1 AS a")
    )
    lookup_df = make_df(
        any_spark,
        [(None, "none"), (7, "hot"), (7, "twice"), (3, "cold")],
        "id bigint, b string",
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["id"], how),
        null_safe_join(df, lookup_df, ["id"], how),
    )
    assert lookup_join(df, lookup_df, ["id"], how).where("id IS NULL").isEmpty() == (
        how == "anti"
    )


def test_lookup_is_broadcast_only_if_measured_size_is_below_threshold(spark):
    df = spark.range(100_000)
    lookup_df = spark.range(20).selectExpr("id", "repeat('x', 2000) AS text")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "Broadcast" not in get_query_plan(lookup_join(df, lookup_df, ["id"]))
        assert "BroadcastHashJoin" in get_query_plan(
            lookup_join(df, lookup_df.where("id < 2"), ["id"])
        )


def test_keys_that_are_small_only_on_disk_are_not_broadcast(spark, target):
    spark.range(200_000).selectExpr(
        "id", *(f"0L AS stat_{i}" for i in range(30))
    ).write.parquet(target.uri)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        joined_df = join_on_key(
            [spark.read.parquet(target.uri).select("id") for _ in range(3)]
        )
        assert joined_df.toArrow().num_rows == 200_000
        assert "Broadcast" not in get_query_plan(joined_df)


def test_hot_key_is_split_across_tasks(spark_at_scale):
    skewed_df = make_skewed_df(spark_at_scale)
    uniform_df = spark_at_scale.range(60_000).withColumn("value", F.col("id") * 2)
    assert largest_task_share(skewed_df.join(uniform_df, "id")) > 0.4
    with session_settings(spark_at_scale, {HOT_KEY_ROWS_SETTING: "500"}):
        assert largest_task_share(join_on_key([skewed_df, uniform_df])) < 0.2
        assert largest_task_share(join_on_key([uniform_df, skewed_df])) < 0.2
        assert (
            largest_task_share(lookup_join(skewed_df, uniform_df, ["id"], "left")) < 0.2
        )


def test_high_fanout_key_is_split_across_tasks_even_for_small_inputs(spark):
    df = spark.range(3000, numPartitions=1)
    joined_df = join_on_key(
        [
            df.selectExpr("greatest(id, 1000) AS id", f"id AS {name}")
            for name in ("left", "right")
        ]
    )
    assert "SortMergeJoin" in get_query_plan(
        joined_df
    ) and "Inner, Build" not in get_query_plan(joined_df)
    assert largest_task_share(joined_df) < 0.3


def test_exact_duplicates_in_single_partition_are_redistributed(spark):
    df = spark.range(900, numPartitions=1).selectExpr("greatest(id, 399) AS id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = join_on_key(
            [df.withColumn(name, F.lit(1)) for name in ("base", "battle", "repro")]
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 400**3 + 500 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


def test_equal_sized_keys_get_same_salt_count(spark):
    df = spark.range(1400).selectExpr("id % 2 AS id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        assert [hot_key.salts for hot_key in find_hot_keys([df, df], ["id"])] == [
            49,
            49,
        ]


def test_salt_is_independent_of_row_order_within_partition(spark_at_scale):
    rows = [(7, a, b) for a in (None, 1, 2) for b in (None, 1, 2)] * 4
    dfs = [
        make_df(spark_at_scale, ordered_rows, "id bigint, a int, b int").coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    ]
    assert_same_rows(
        *(with_salt(df, ["id"], find_hot_keys([df], ["id"]), 0) for df in dfs)
    )


def test_small_key_filter_is_pushed_down_without_shuffle(spark, target):
    spark.range(-5000, 5000).write.parquet(target.uri)
    keys = [-(2**63), *range(-4000, 4000, 100), 2**63 - 1]
    filtered_df = filter_by_keys(
        spark.read.parquet(target.uri),
        materialize_with_size(make_df(spark, zip(keys), "id bigint")),
        "id",
    )
    assert "PushedFilters: [Or(" in get_query_plan(
        filtered_df
    ) and "Exchange hashpartitioning" not in get_query_plan(filtered_df)
    assert [id for (id,) in rows_of(filtered_df)] == keys[1:-1]


def test_only_hot_keys_are_detected_and_unskewed_inputs_are_shuffled_once(
    spark_at_scale,
):
    with session_settings(spark_at_scale, {HOT_KEY_ROWS_SETTING: "5000"}):
        assert len(find_hot_keys([make_skewed_df(spark_at_scale)], ["id"])) == 1
        dfs = [
            spark_at_scale.range(9000).selectExpr("id", f"id + {i} AS value_{i}")
            for i in range(3)
        ]
        plan = get_query_plan(join_on_key(dfs))
    assert plan.count("Exchange hashpartitioning") == 3
    assert "_salt" not in plan


def test_rejects_incompatible_schemas_and_unsupported_join_type(spark):
    df = spark.sql("SELECT 1L AS id, 2 AS hp")
    with pytest.raises(SchemaError, match="share columns"):
        join_on_key([df, spark.sql("SELECT 1L AS id, 3 AS HP")])
    with pytest.raises(SchemaError, match="lacks"):
        join_on_key([df, spark.sql("SELECT 1L AS number")])
    with pytest.raises(SchemaError, match="types"):
        join_on_key([df, spark.sql("SELECT '1' AS id")])
    with pytest.raises(ValueError, match="full"):
        lookup_join(df, df, ["id"], "full")
