from random import Random

import pytest
from pyspark.sql import functions as F

from bestiary.operators.materialize import materialize_with_size
from bestiary.paths import SharedPath
from bestiary.schemas import SchemaError
from bestiary.sinks import versioned
from bestiary.sinks.upsert import StateTable, UpsertTable
from bestiary.sinks.versioned import VersionedTable
from tests.builders import make_df
from tests.comparison import rows_of
from tests.faults import crash_before_commit, inject_task_failures

ROW = "id bigint, time bigint, value bigint"


def test_replace_accepts_dataframe_read_from_same_table(spark, target):
    table = VersionedTable(target)
    original_df = table.replace(spark.range(3), hour="first")
    table.replace(original_df.selectExpr("id * 10 AS id"), hour="second")

    reopened = VersionedTable(target)
    assert rows_of(reopened.read()) == [(0,), (10,), (20,)]
    assert (reopened.note("hour"), reopened.current().row_count) == ("second", 3)
    assert rows_of(original_df) == [(0,), (1,), (2,)]


def test_failed_write_leaves_previous_version_readable(spark, target):
    table = VersionedTable(target / "numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(100).select(
                F.when(F.col("id") == 50, F.raise_error("halfway")).otherwise(1)
            )
        )
    with crash_before_commit("numbers"):
        table.replace(spark.range(100))
    assert rows_of(VersionedTable(target / "numbers").read()) == [(0,), (1,)]


def test_retried_task_rows_are_written_and_counted_once(spark, target):
    table = VersionedTable(target)
    assert (
        table.replace(inject_task_failures(spark.range(1000, numPartitions=4))).count()
        == 1000
    )
    assert table.current().row_count == 1000


def test_reader_sees_commits_from_another_instance(spark, target):
    reader = VersionedTable(target)
    writer = VersionedTable(target)
    with pytest.raises(FileNotFoundError):
        reader.read()
    for row_count in (1, 2, 3, 4, 5):
        writer.replace(spark.range(row_count, numPartitions=1))
        assert row_count not in (1, 5) or reader.read().count() == row_count


def test_concurrent_write_conflict_raises_and_preserves_first_commit(spark, target):
    def save_with_concurrent_append(writer, folder):
        writer.parquet(folder)
        VersionedTable(target).append(spark.range(7, 8))

    with pytest.raises(FileExistsError, match="another writer"):
        VersionedTable(target, save_with_concurrent_append).append(spark.range(1))
    assert rows_of(VersionedTable(target).read()) == [(7,)]


def test_append_compacts_parts_to_stay_within_limit(spark, target, monkeypatch):
    monkeypatch.setattr(versioned, "MOST_PARTS", 4)
    table = VersionedTable(target)
    for batch_id in range(9):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch=batch_id
        )
        assert len(table.current().parts) <= 4
    assert rows_of(table.read()) == [(batch_id,) for batch_id in range(9)]
    assert rows_of(table.read(table.current().parts[-1:])) == [(8,)]
    with pytest.raises(SchemaError):
        table.append(spark.range(1).toDF("other"))


def test_superseded_folders_are_listed_but_not_deleted(spark, target):
    table = VersionedTable(target)
    table.replace(spark.range(1))
    old_path = table.location(table.current().parts[0])
    table.replace(spark.range(2))
    table.append(spark.range(3))
    assert [folder.uri for folder in table.superseded()] == [old_path.uri]
    assert old_path.exists()


def test_out_of_order_upserts_match_reference_implementation(
    any_spark, target, monkeypatch
):
    monkeypatch.setattr(versioned, "MOST_PARTS", 4)
    table = StateTable(SharedPath(any_spark, target.uri), "id", ["time"])
    expected = [(id, None, value) for id in [None, *range(25)] for value in range(2)]
    table.start_from(make_df(any_spark, expected, ROW))

    random = Random(0)
    for batch_size in (3, 0, 3, 3, 3, 25, 4):
        batch = [
            (random.randrange(20, 30), time, time * 7)
            for time in random.choices(range(12), k=batch_size)
        ]
        table.upsert(make_df(any_spark, batch, ROW))
        keys = {id for id, _, _ in batch}
        existing_rows = [row for row in expected if row[0] in keys]
        latest_rows = [
            max(
                row
                for row in existing_rows + batch
                if row[0] == id and row[1] is not None
            )
            for id in keys
        ]
        expected = [row for row in expected if row not in existing_rows] + latest_rows

        before_df, after_df = table.last_change()
        assert (set(rows_of(before_df)), rows_of(after_df)) == (
            set(existing_rows),
            sorted(latest_rows),
        )
        assert rows_of(table.read()) == rows_of(make_df(any_spark, expected, ROW))
    matched_df = table.rows_of(materialize_with_size(any_spark.range(19, 22)))
    assert set(rows_of(matched_df)) == {
        row for row in expected if row[0] in (19, 20, 21)
    }


def test_small_upsert_does_not_rewrite_table(spark, target):
    table = UpsertTable(target, "id", ["time"])
    table.start_from(
        spark.range(100).selectExpr("id", "bigint(NULL) AS time", "0L AS value")
    )
    (base_part,) = table.stored.current().parts
    for time in range(2):
        table.upsert(make_df(spark, [(1, time, 5)], ROW))
    assert table.stored.current().parts[0] == base_part
    with pytest.raises(FileExistsError):
        table.start_from(table.read())
