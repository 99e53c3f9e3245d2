from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.sql.types import StructType

from bestiary.operators.skew import find_hot_keys
from bestiary.paths import SharedPath, shared_folder
from bestiary.plans.ingest.handover import load_via_csv_staging
from bestiary.sinks.catalog import BucketSpec, Labels, Namespace, columns_ddl
from bestiary.sinks.partitions import replace_partitions
from bestiary.sinks.versioned import VersionedTable
from tests.builders import make_df
from tests.comparison import assert_same_rows, get_query_plan, rows_of
from tests.faults import crash_before_commit
from tests.odd_tables import CSV_CHARACTERS, TEXTS

LABELS = Labels('Keeper\'s "notes"', owner_team="team:field", pii=True)
ALL_TYPES_SQL = """SELECT 1L AS id, 2 AS `Sp. Attack`, 6.9BD AS `back``tick`, float(1.5) AS ratio, true AS flag,
    DATE '2025-10-26' AS day, TIMESTAMP_NTZ '2025-10-26 02:30:00' AS seen, INTERVAL 90 SECONDS AS took,
    array(cast(1 AS decimal(10, 2))) AS sizes, map('a', named_struct('Type 1', 'Ice')) AS nested"""


def test_ddl_preserves_decimal_scale_and_quotes_column_names(spark):
    schema = spark.sql(ALL_TYPES_SQL).schema
    assert "`back``tick` DECIMAL(2,1)" in columns_ddl(schema)
    assert (
        StructType.fromDDL(columns_ddl(schema)).simpleString() == schema.simpleString()
    )


def test_publish_table_writes_rows_and_labels(spark, target):
    catalog = Namespace(target)
    df = spark.sql(ALL_TYPES_SQL)
    assert catalog.publish_table("things", df, LABELS).collect() == df.collect()
    assert LABELS.properties().items() <= catalog.properties("things").items()
    assert (
        spark.catalog.getTable(catalog.qualified("things")).description
        == LABELS.description
    )


def test_republish_overwrites_rows_labels_and_schema(spark, target):
    catalog = Namespace(target)
    catalog.publish_table("things", spark.range(3), LABELS).collect()
    assert rows_of(
        catalog.publish_table("things", spark.range(1), Labels("Fewer."))
    ) == [(0,)]
    assert catalog.properties("things")["pii"] == "false"
    assert rows_of(
        catalog.publish_table("things", spark.sql("SELECT 'a' AS name"), LABELS)
    ) == [("a",)]


def test_publish_does_not_overwrite_managed_table(spark, target):
    catalog = Namespace(target)
    spark.range(2).write.saveAsTable(catalog.qualified("precious"))
    with pytest.raises(ValueError, match="external"):
        catalog.publish_table("precious", spark.range(9), LABELS)
    assert catalog.read("precious").count() == 2


def test_table_stays_readable_during_schema_change(spark, target, monkeypatch):
    catalog = Namespace(target)
    run_sql = spark.sql
    counts = set()
    catalog.publish_table("things", spark.range(3), LABELS)

    def run_and_record_count(statement):
        result = run_sql(statement)
        counts.add(catalog.read("things").count())
        return result

    monkeypatch.setattr(spark, "sql", run_and_record_count)
    assert catalog.publish_table(
        "things", run_sql("SELECT 'a' AS name"), LABELS
    ).columns == ["name"]
    assert counts == {3, 1}


def test_bucketed_tables_join_correctly_without_shuffle(spark_at_scale, target):
    catalog = Namespace(SharedPath(spark_at_scale, target.uri))
    input_dfs = [
        spark_at_scale.range(500).selectExpr("id % 200 AS id", f"id AS {name}")
        for name in ("left", "right")
    ]
    catalog.publish_table("left", input_dfs[0], LABELS)
    published_dfs = [
        catalog.publish_table(df.columns[1], df, LABELS, BucketSpec("id", 5))
        for df in input_dfs
    ]
    left_df = catalog.read("left_bucketed")
    right_df = catalog.read("right_bucketed")
    assert "Exchange" not in get_query_plan(left_df.join(right_df, "id"))
    assert_same_rows(
        left_df.join(right_df, "id"), input_dfs[0].join(input_dfs[1], "id")
    )
    assert_same_rows(published_dfs[0], input_dfs[0])
    assert len(left_df.inputFiles()) == 5
    assert not [
        table
        for table in spark_at_scale.catalog.listTables(catalog.name)
        if table.name.startswith("draft")
    ]


def test_hot_and_null_keys_are_stored_unbucketed_to_avoid_skew(spark_at_scale, target):
    catalog = Namespace(SharedPath(spark_at_scale, target.uri))
    df = spark_at_scale.range(3000, numPartitions=8).selectExpr(
        "array(9, NULL, id)[int(id % 3)] AS id"
    )
    bucket_spec = BucketSpec("id", 8, find_hot_keys([df], ["id"]))
    assert_same_rows(catalog.publish_table("copies", df, LABELS, bucket_spec), df)
    for table_name, expected_count in {
        "copies_bucketed": 1000,
        "copies_spread": 2000,
    }.items():
        rows_per_file = Counter(
            catalog.read(table_name).selectExpr("input_file_name()").collect()
        ).values()
        assert sum(rows_per_file) == expected_count and max(rows_per_file) < 400


def test_replaces_only_requested_partitions(spark, target):
    def make_counts(*rows):
        return make_df(
            spark,
            [(date(2025, 10, day), count) for day, count in rows],
            "day date, count int",
        )

    table = VersionedTable(target / "counts")
    refresh_days = [date(2025, 10, 2), date(2025, 10, 3)]
    initial_df = replace_partitions(
        table, make_counts((1, 10), (2, 20), (3, 30)), "day"
    )
    original_files = (table.data / "day=2025-10-01").names()
    assert_same_rows(
        replace_partitions(table, make_counts((2, 21)), "day", refresh_days),
        make_counts((1, 10), (2, 21)),
    )
    assert (table.data / "day=2025-10-01").names() == original_files
    assert [folder.uri.split("/")[-2] for folder in table.superseded()] == [
        f"day={day}" for day in refresh_days
    ]
    assert "PartitionFilters: [isnotnull(day" in get_query_plan(
        table.read().where("day = '2025-10-01'")
    )

    with crash_before_commit("counts"):
        replace_partitions(table, make_counts((1, 11), (2, 22)), "day")
    assert_same_rows(table.read(), make_counts((1, 10), (2, 21)))
    assert_same_rows(
        replace_partitions(table, make_counts((4, 40)), "day"), make_counts((4, 40))
    )
    assert (initial_df.count(), table.current().row_count) == (3, 1)


def test_csv_staging_round_trips_edge_case_strings_and_cleans_up(spark, target):
    texts = [
        None,
        *TEXTS,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product(CSV_CHARACTERS, repeat=length)
        ),
    ]
    df = make_df(
        spark,
        [(text, text, text) for text in texts],
        "first string, middle string, last string",
    )
    shared_dir = shared_folder(spark)
    entries_before = set(shared_dir.names())
    assert_same_rows(load_via_csv_staging(df, Namespace(target), "texts", LABELS), df)
    assert set(shared_dir.names()) == entries_before
