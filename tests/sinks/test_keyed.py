from bestiary.operators.materialize import materialize_with_size
from bestiary.session import PARTITIONS_SETTING, session_settings
from bestiary.sinks.keyed import KeyedTable
from bestiary.sinks.versioned import VersionedTable
from tests.comparison import get_query_plan, rows_of


def look_up(table, start, end):
    return table.rows_of(
        materialize_with_size(table.path.spark.range(start, end)), table.current().parts
    )


def test_single_key_lookup_reads_one_bucket_per_part_without_shuffle(spark, target):
    table = KeyedTable(target, "id")
    for batch_id in range(2):
        table.append(spark.range(500).selectExpr("id", f"{batch_id} AS batch"))
    result_df = look_up(table, 77, 78)
    assert rows_of(result_df) == [(77, 0), (77, 1)]
    assert (len(result_df.inputFiles()), len(table.read().inputFiles())) == (2, 16)
    assert "Exchange hashpartitioning" not in get_query_plan(result_df)


def test_lookup_handles_empty_unbucketed_and_differently_bucketed_parts(spark, target):
    df = spark.range(40).selectExpr("nullif(id, 3) AS id")
    table = KeyedTable(target, "id")
    VersionedTable(target).append(df)
    table.append(df.where("id < 0"))
    table.append(df)
    with session_settings(spark, {PARTITIONS_SETTING: "3"}):
        table.append(df)
    assert rows_of(look_up(table, 2, 5)) == [(2,)] * 3 + [(4,)] * 3
    assert rows_of(look_up(table, 0, 0)) == []
    assert VersionedTable(target).read().count() == table.current().row_count == 120


def test_hot_key_bucket_is_written_by_multiple_tasks(spark, target):
    table = KeyedTable(target, "id")
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "xxhash64(id) AS value"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        table.append(skewed_df)
    result_df = look_up(table, 0, 1)
    assert result_df.count() == 10_000 and len(result_df.inputFiles()) > 2
