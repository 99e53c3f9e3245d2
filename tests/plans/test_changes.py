import os
import shutil
from datetime import date

import pytest

from bestiary.expected import load_expected_sql
from bestiary.plans.changes.backfill import DAILY_COUNTS_TABLE, type_count_backfill
from bestiary.plans.changes.history import HISTORY_TABLE, creature_version_history
from bestiary.plans.changes.incremental import (
    LEDGER_TABLE,
    LIVE_PROFILE_TABLE,
    incremental_profile_refresh,
)
from bestiary.plans.changes.upsert import CURRENT_TABLE, upsert_creature_changes
from bestiary.schemas import CHANGES, CREATURES
from bestiary.sinks.catalog import Labels, Namespace
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_table
from tests.builders import (
    add_file,
    make_creature,
    delete,
    make_change,
    hours_after_start,
    make_sized_creature,
)
from tests.comparison import assert_same_rows, rows_of, run_sql, stored
from tests.faults import crash_before_commit


@pytest.mark.parametrize("batches", [1, 5])
def test_interrupted_upsert_resumes_to_same_result_for_any_batch_count(
    spark, odd_source, target, batches
):
    table = VersionedTable(target / CURRENT_TABLE)
    with crash_before_commit(CURRENT_TABLE, spared=2):
        upsert_creature_changes(spark, odd_source, target.uri, batches=3)
    assert table.note("applied_through")
    assert not table.read().isEmpty()

    expected = run_sql(load_expected_sql()["upsert_creature_changes"], odd_source)
    assert_same_rows(
        upsert_creature_changes(spark, odd_source, target.uri, batches), expected
    )
    final_version = table.current().number
    assert_same_rows(upsert_creature_changes(spark, odd_source, target.uri), expected)
    assert table.current().number == final_version


@pytest.mark.parametrize("job", [upsert_creature_changes, incremental_profile_refresh])
def test_stale_late_change_does_not_overwrite_update_or_undo_delete(
    spark, inbox, target, job
):
    add_file(inbox, CREATURES, [make_creature(1), make_creature(2), make_creature(3)])
    job(
        spark,
        add_file(
            inbox,
            CHANGES,
            [delete(1, 1, 5), make_change(2, make_creature(2, name="new"), 5)],
        ),
        target.uri,
    )

    late_changes = [
        make_change(3, make_creature(1), 4, 9),
        make_change(4, make_creature(2, name="old"), 4, 9),
        make_change(5, make_creature(3, name="late"), 4, 9),
    ]
    feed_only_source = add_file(inbox / "later", CHANGES, late_changes)
    assert rows_of(job(spark, feed_only_source, target.uri), "id", "name") == [
        (2, "new"),
        (3, "late"),
    ]


@pytest.mark.parametrize("table", [LIVE_PROFILE_TABLE, LEDGER_TABLE])
def test_incremental_refresh_recovers_from_crash_and_is_idempotent(
    spark, inbox, target, table
):
    add_file(
        inbox,
        CREATURES,
        [
            make_sized_creature(1, "10.0"),
            make_sized_creature(2, "20.0"),
            make_sized_creature(3, "30.0", gen=2),
        ],
    )
    source = add_file(
        inbox,
        CHANGES,
        [
            make_change(1, make_sized_creature(3, "30.0"), 1),
            make_change(2, make_creature(2, gen=2), 1),
        ],
    )
    with crash_before_commit(table, spared=int(table == LIVE_PROFILE_TABLE)):
        incremental_profile_refresh(spark, source, target.uri)

    profile_df = incremental_profile_refresh(spark, source, target.uri)
    assert rows_of(profile_df, "id", "type_count", "bmi_rank") == [(1, 2, 2), (3, 2, 1)]
    assert (
        incremental_profile_refresh(spark, source, target.uri).inputFiles()
        == profile_df.inputFiles()
    )


@pytest.mark.parametrize("job", [upsert_creature_changes, incremental_profile_refresh])
def test_late_arriving_file_is_applied_without_rereading_processed_files(
    spark, inbox, target, job
):
    add_file(inbox, CREATURES, [])
    source = add_file(inbox, CHANGES, [make_change(2, make_creature(2), 5)])
    job(spark, source, target.uri)
    # Corrupt the processed file so that rereading it would fail, preserving its size and timestamps.
    processed_file = inbox / f"{CHANGES.name}.parquet" / "part-000.parquet"
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    late_source = add_file(
        inbox / "late", CHANGES, [make_change(1, make_creature(1), 1)]
    )
    shutil.copy(
        f"{late_source}/{CHANGES.name}.parquet/part-000.parquet",
        processed_file.with_name("late.parquet"),
    )
    assert rows_of(job(spark, source, target.uri), "id") == [(1,), (2,)]


@pytest.mark.parametrize("job", [upsert_creature_changes, incremental_profile_refresh])
def test_new_changes_are_applied_after_catalog_feed_is_replaced(
    spark, inbox, target, job
):
    catalog = Namespace(target / "raw")
    catalog.publish_table(
        CREATURES.name,
        read_table(spark, add_file(inbox, CREATURES, []), CREATURES),
        Labels("Wide."),
    )
    for id in (2, 1):
        changes_df = read_table(
            spark,
            add_file(
                inbox / str(id), CHANGES, [make_change(id, make_creature(id), id)]
            ),
            CHANGES,
        )
        catalog.publish_table(CHANGES.name, changes_df, Labels("Edits."))
        current_df = job(spark, f"catalog:{catalog.name}", target.uri)
    assert rows_of(current_df, "id") == [(1,), (2,)]


def test_history_keeps_all_columns_and_closes_version_on_delete(spark, inbox, target):
    original = make_creature(1)
    updated = make_creature(1, egg_cycles=5)
    changes = [
        make_change(1, original, 1),
        make_change(2, original, 2),
        make_change(3, updated, 3),
        delete(4, 1, 4),
        make_change(5, updated, 5),
    ]
    creature_version_history(spark, add_file(inbox, CHANGES, changes), target.uri)
    history_df = stored(target, HISTORY_TABLE)
    assert set(CREATURES.columns) < set(history_df.columns)
    assert rows_of(
        history_df, "version_no", "valid_from", "valid_to", "egg_cycles"
    ) == [
        (1, hours_after_start(1), hours_after_start(3), 20),
        (2, hours_after_start(3), hours_after_start(4), 5),
        (3, hours_after_start(5), None, 5),
    ]


def test_single_day_backfill_leaves_other_partitions_unchanged(spark, inbox, target):
    friday = date(2025, 10, 24)
    saturday = date(2025, 10, 25)
    add_file(inbox, CREATURES, [make_creature(1)])
    # 22:00 UTC on Friday is midnight in Amsterdam.
    source = add_file(
        inbox,
        CHANGES,
        [
            make_change(1, make_creature(2), 21.9),
            make_change(2, make_creature(3), 1, received=22),
        ],
    )
    assert rows_of(type_count_backfill(spark, source, target.uri)) == [
        (friday, "Water", 2),
        (saturday, "Water", 3),
    ]
    friday_files = [
        file
        for file in stored(target, DAILY_COUNTS_TABLE).inputFiles()
        if f"day={friday}/" in file
    ]

    add_file(inbox, CREATURES, [make_creature(4)])
    counts_df = type_count_backfill(spark, source, target.uri, days=[saturday])
    assert rows_of(counts_df) == [(friday, "Water", 2), (saturday, "Water", 4)]
    assert [
        file for file in counts_df.inputFiles() if f"day={saturday}/" not in file
    ] == friday_files
