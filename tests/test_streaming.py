"""Tests for stream restarts, recovery and incremental input. The corrupted records are synthetic test data."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from bestiary.expected import load_expected_sql
from bestiary.jobs import GROUPS, JOBS
from bestiary.plans.ingest.csv_load import REJECTS_TABLE
from bestiary.schemas import CHANGES, CREATURES, DECLARED_TABLES, SchemaError
from bestiary.sinks.catalog import Labels, Namespace
from bestiary.sinks.upsert import UpsertTable
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_table
from bestiary.streaming import changes, ingest, schema_check
from bestiary.streaming.relay import SourceReplacedError
from tests.builders import (
    HEADER,
    add_file,
    make_creature,
    delete,
    make_change,
    make_sized_creature,
    write_csv,
)
from tests.comparison import assert_same_rows, rows_of, run_sql, stored
from tests.faults import crash_before_commit


def copy_to_inbox(odd_source, inbox, file_name, tables):
    for table in tables:
        (inbox / f"{table.name}.parquet").mkdir(parents=True, exist_ok=True)
        shutil.copy(
            Path(odd_source) / f"{table.name}.parquet" / file_name,
            inbox / f"{table.name}.parquet",
        )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_csv_ingest", REJECTS_TABLE),
        ("stream_source_join", ingest.JOINED_TABLE),
        ("stream_upsert_metrics", changes.METRICS_TABLE),
        ("stream_type_counts", changes.STATE_TABLE),
        ("stream_type_counts", changes.TYPE_COUNTS_TABLE),
        ("stream_hourly_changes", changes.HOURS_TABLE),
        ("stream_bmi_leaders", changes.LEADERBOARD_TABLE),
        ("stream_schema_check", schema_check.LIVE_VERDICTS_TABLE),
    ],
)
def test_stream_recovers_from_mid_batch_crash_without_data_loss_or_duplicates(
    spark, odd_source, inbox, target, name, table
):
    copy_to_inbox(odd_source, inbox, "part-000.parquet", DECLARED_TABLES)
    copy_to_inbox(odd_source, inbox, "part-001.parquet", [CREATURES])
    job = JOBS[name]
    statement = load_expected_sql()[name]
    assert_same_rows(job(spark, inbox, target.uri), run_sql(statement, inbox))

    copy_to_inbox(odd_source, inbox, "part-001.parquet", DECLARED_TABLES)
    with crash_before_commit(table):
        job(spark, inbox, target.uri)
    assert_same_rows(job(spark, inbox, target.uri), run_sql(statement, odd_source))


def test_replay_of_written_but_uncheckpointed_batch_is_idempotent(
    spark, inbox, target, monkeypatch
):
    original_replace = VersionedTable.replace

    def replace_then_crash(table, df, **metadata):
        original_replace(table, df, **metadata)
        raise OSError("simulated crash")

    first_change = make_change(1, make_creature(1), 1)
    second_change = make_change(2, make_creature(2), 1.5)
    source = add_file(inbox, CHANGES, [first_change])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(VersionedTable, "replace", replace_then_crash)
        changes.stream_hourly_changes(spark, source, target.uri)
    add_file(inbox, CHANGES, [first_change, second_change])
    assert rows_of(
        changes.stream_hourly_changes(spark, source, target.uri), "changes"
    ) == [(2,)]


@pytest.mark.parametrize("job", GROUPS["streaming"])
def test_stream_starts_with_empty_source(spark, odd_source, inbox, target, job):
    for table in DECLARED_TABLES:
        (inbox / f"{table.name}.parquet").mkdir(parents=True)
    add_file(inbox, CREATURES, [])
    assert job(spark, inbox, target.uri).collect() == []
    copy_to_inbox(
        odd_source,
        inbox,
        "part-001.parquet",
        [table for table in DECLARED_TABLES if table != CREATURES],
    )
    assert_same_rows(
        job(spark, inbox, target.uri), run_sql(load_expected_sql()[job.__name__], inbox)
    )


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(
    spark, inbox, target
):
    VersionedTable(target / changes.METRICS_TABLE).replace(spark.range(1), batch=5)
    with pytest.raises(Exception, match="progress was lost"):
        changes.stream_upsert_metrics(
            spark,
            add_file(inbox, CHANGES, [make_change(1, make_creature(1), 1)]),
            target.uri,
        )


def test_streams_share_target_and_process_file_with_old_modification_time(
    spark, inbox, target
):
    add_file(inbox, CREATURES, [])
    source = add_file(inbox, CHANGES, [make_change(1, make_creature(1), 1)])
    changes.stream_type_counts(spark, source, target.uri)
    add_file(inbox, CHANGES, [make_change(2, make_creature(2), 2)])
    os.utime(inbox / f"{CHANGES.name}.parquet" / "part-001.parquet", (0, 0))
    assert rows_of(changes.stream_bmi_leaders(spark, source, target.uri), "id") == [
        (1,),
        (2,),
    ]
    assert rows_of(
        changes.stream_type_counts(spark, source, target.uri), "type_count"
    ) == [(2,)]


def test_single_file_is_processed_once_in_multiple_batches(spark, data_dir, target):
    for _ in range(2):
        ingest.stream_csv_ingest(spark, str(data_dir / "sf0.001"), target.uri)
    assert VersionedTable(target / CREATURES.name).note("batch") == 1
    assert set(CREATURES.columns) < set(stored(target, CREATURES.name).columns)


def test_csv_files_are_ingested_incrementally(spark, inbox, target):
    inbox.mkdir()
    assert ingest.stream_csv_ingest(spark, f"csv:{inbox}", target.uri).isEmpty()
    write_csv(
        inbox / "first 100%.csv",
        [HEADER, make_creature(1, name="two\nlines"), "2,short"],
    )
    ingest.stream_csv_ingest(spark, f"csv:{inbox}", target.uri)
    write_csv(inbox / "a second [copy].csv", [HEADER, make_creature(3)])
    outcomes = rows_of(
        ingest.stream_csv_ingest(spark, f"csv:{inbox}", target.uri),
        "record_id",
        "outcome",
        "id",
    )
    assert [row[1:] for row in outcomes] == [
        ("loaded", 1),
        ("bad_field_count", None),
        ("loaded", 3),
    ]
    assert rows_of(stored(target, REJECTS_TABLE), "file_name", "record_text") == [
        ("first 100%.csv", "2,short")
    ]


def test_leaderboard_promotes_next_creature_on_leader_delete_or_bmi_decrease(
    spark, inbox, target
):
    add_file(
        inbox, CREATURES, [make_sized_creature(id, f"{id}0.0") for id in range(1, 5)]
    )
    rankings = []
    for change in (
        make_change(1, make_creature(9, gen=2), 1),
        delete(2, 4, 2),
        make_change(3, make_sized_creature(3, "1.0"), 3),
    ):
        leaderboard_df = changes.stream_bmi_leaders(
            spark, add_file(inbox, CHANGES, [change]), target.uri, leaders=2
        )
        rankings.append([id for _, id, _ in rows_of(leaderboard_df)])
    assert rankings == [[4, 3], [3, 2], [2, 1]]


def test_state_table_is_scanned_only_when_leaders_may_have_changed(
    spark, inbox, target, monkeypatch
):
    def get_leaders_after(change):
        return rows_of(
            changes.stream_bmi_leaders(
                spark, add_file(inbox, CHANGES, [change]), target.uri, leaders=2
            )
        )

    add_file(
        inbox, CREATURES, [make_sized_creature(id, f"{id}0.0") for id in range(1, 5)]
    )
    initial_leaders = get_leaders_after(delete(1, 2, 1))
    with monkeypatch.context() as patch:
        patch.delattr(UpsertTable, "read")
        assert (
            get_leaders_after(make_change(2, make_sized_creature(1, "29.0"), 2))
            == initial_leaders
        )
        assert get_leaders_after(make_change(3, make_sized_creature(4, "41.0"), 2)) == [
            (1, 4, 41.0),
            (2, 3, 30.0),
        ]
    assert get_leaders_after(make_change(4, make_sized_creature(1, "30.0"), 3)) == [
        (1, 4, 41.0),
        (2, 1, 30.0),
    ]
    with monkeypatch.context() as patch:
        patch.delattr(UpsertTable, "read")
        assert get_leaders_after(make_change(5, make_sized_creature(9, "50.0"), 4)) == [
            (1, 9, 50.0),
            (2, 4, 41.0),
        ]


def test_running_stream_picks_up_new_files(spark, inbox, target):
    source = add_file(inbox, CHANGES, [make_change(1, make_creature(1), 1)])
    table = VersionedTable(target / changes.METRICS_TABLE)

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 60
        while table.note("batch") != batch_id:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            changes.stream_upsert_metrics, spark, source, target.uri, "100 milliseconds"
        )
        try:
            wait_for_batch(0)
            add_file(inbox, CHANGES, [make_change(2, make_creature(2), 2)])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert rows_of(future.result(), "id") == [(1,), (2,)]


def test_stream_reads_from_catalog_table(spark, inbox, target):
    catalog = Namespace(target)
    changes_df = read_table(
        spark, add_file(inbox, CHANGES, [make_change(1, make_creature(1), 1)]), CHANGES
    )
    catalog.publish_table(CHANGES.name, changes_df, Labels(CHANGES.description))
    assert rows_of(
        changes.stream_upsert_metrics(spark, f"catalog:{catalog.name}"), "id"
    ) == [(1,)]


def test_stream_fails_on_missing_required_column(spark, inbox):
    source = add_file(
        inbox,
        CHANGES.narrowed(CHANGES.columns[:6]),
        [make_change(1, make_creature(1), 1)],
    )
    with pytest.raises(SchemaError, match="gen"):
        changes.stream_upsert_metrics(spark, source)


def make_change_feed(spark, folder, id):
    return read_table(
        spark,
        add_file(folder / str(id), CHANGES, [make_change(id, make_creature(id), id)]),
        CHANGES,
    )


def test_stream_reads_published_table_appends_and_fails_on_replace(
    spark, inbox, target, monkeypatch
):
    monkeypatch.setattr("bestiary.sinks.versioned.MOST_PARTS", 4)
    source_table = VersionedTable(target / CHANGES.name)
    for ids in ([1], [2], [3, 4, 5, 6]):
        for id in ids:
            source_table.append(make_change_feed(spark, inbox, id))
        metrics_df = changes.stream_upsert_metrics(
            spark, target.uri, target.uri, namespace="followed"
        )
        assert rows_of(metrics_df, "id") == [(id,) for id in range(1, ids[-1] + 1)]
    assert stored(target, changes.METRICS_TABLE).count() == 6
    assert_same_rows(spark.table(f"followed.{changes.METRICS_TABLE}"), metrics_df)
    source_table.replace(make_change_feed(spark, inbox, 7))
    with pytest.raises(SourceReplacedError):
        changes.stream_upsert_metrics(spark, target.uri, target.uri)


def test_running_stream_reads_published_table_appends_and_fails_on_replace(
    spark, inbox, target
):
    source_table = VersionedTable(target / CHANGES.name)
    metrics_table = VersionedTable(target / changes.METRICS_TABLE)
    source_table.append(make_change_feed(spark, inbox, 1))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            changes.stream_upsert_metrics,
            spark,
            target.uri,
            target.uri,
            "100 milliseconds",
        )
        deadline = time.monotonic() + 60
        for batch_id, write in enumerate([source_table.append, source_table.replace]):
            while (
                metrics_table.note("batch") != batch_id and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            write(make_change_feed(spark, inbox, batch_id + 2))
    assert isinstance(future.exception(), SourceReplacedError)
    assert rows_of(metrics_table.read(), "id") == [(1,), (2,)]


def test_stream_fails_when_single_file_source_is_replaced(spark, inbox, target):
    def write_file_and_run_stream(change_rows):
        folder = add_file(inbox / str(len(change_rows)), CHANGES, change_rows)
        shutil.copy(
            f"{folder}/{CHANGES.name}.parquet/part-000.parquet",
            inbox / f"{CHANGES.name}.parquet",
        )
        return changes.stream_upsert_metrics(spark, str(inbox), target.uri)

    assert write_file_and_run_stream([make_change(1, make_creature(1), 1)]).count() == 1
    with pytest.raises(SourceReplacedError):
        write_file_and_run_stream(
            [make_change(1, make_creature(1), 1), make_change(2, make_creature(2), 2)]
        )
