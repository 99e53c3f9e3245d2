"""Tests for the tables written by the ingestion jobs. The corrupt records are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql.types import StringType

from bestiary.plans.ingest.csv_load import (
    REJECTS_TABLE,
    load_csv_evolving_schema,
    load_dataset_csv,
    merge_csv_delivery,
)
from bestiary.plans.ingest.source_tables import (
    register_source_tables,
    slice_wide_table,
    write_slices,
)
from bestiary.schemas import (
    BASE,
    CREATURES,
    CSV_RECORDS,
    FULL_BATTLE,
    REPRO,
    SchemaError,
)
from tests.builders import (
    HEADER,
    add_creatures,
    add_file,
    make_creature,
    make_creatures_df,
    make_csv_records,
    write_csv,
)
from tests.comparison import assert_same_rows, rows_of, stored
from tests.faults import crash_before_commit

LINES = [
    HEADER,
    make_creature(1, name="two\nlines"),
    make_creature(2, hp="N/A"),
    "3,short",
    '4,"cut',
    make_creature(None),
]


@pytest.mark.parametrize("load", [load_dataset_csv, load_csv_evolving_schema])
def test_loads_csv_directory_and_stores_rejects_with_line_numbers(
    spark, inbox, target, load
):
    write_csv(inbox / "first.csv", LINES)
    loaded_df = load(spark, f"csv:{inbox}", target.uri)
    assert rows_of(loaded_df, "id", "name") == [
        (None, "Creature None"),
        (1, "two\nlines"),
    ]
    assert rows_of(
        stored(target, REJECTS_TABLE), "file_name", "record_no", "reason", "bad_column"
    ) == [
        ("first.csv", 4, "bad_value", "hp"),
        ("first.csv", 5, "bad_field_count", None),
        ("first.csv", 6, "bad_quoting", None),
    ]


def test_reload_overwrites_previous_load_and_accounts_for_every_record(
    spark, odd_source, target
):
    for _ in range(2):
        loaded_df = load_dataset_csv(spark, odd_source, target.uri)
    records_df = spark.read.parquet(f"{odd_source}/{CSV_RECORDS.name}.parquet").where(
        "record_no != 1"
    )
    processed_df = loaded_df.select("record_id").union(
        stored(target, REJECTS_TABLE).select("record_id")
    )
    assert_same_rows(processed_df, records_df.select("record_id"))


def test_csv_merge_is_idempotent(spark, inbox, target):
    add_file(
        inbox,
        CREATURES,
        [make_creature(1), make_creature(1), make_creature(9), make_creature(None)],
    )
    source = add_file(
        inbox, CSV_RECORDS, make_csv_records({"first.csv": [*LINES, make_creature(5)]})
    )
    first_merge_df = merge_csv_delivery(spark, source, target.uri)
    assert rows_of(first_merge_df, "id", "origin") == [
        (None, "kept"),
        (1, "updated"),
        (5, "inserted"),
        (9, "kept"),
    ]
    assert (6, "null_id") in rows_of(
        stored(target, REJECTS_TABLE), "record_no", "reason"
    )
    assert_same_rows(
        merge_csv_delivery(spark, source, target.uri).drop("origin"),
        first_merge_df.drop("origin"),
    )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, inbox, target):
    add_file(inbox, CREATURES, [make_creature(1)])
    source = add_file(
        inbox, CSV_RECORDS, make_csv_records({"first.csv": [HEADER, make_creature(2)]})
    )
    second_delivery = add_file(
        inbox / "later",
        CSV_RECORDS,
        make_csv_records({"second.csv": [HEADER, make_creature(3)]}),
    )
    merge_csv_delivery(spark, source, target.uri)
    with crash_before_commit(CREATURES.name):
        merge_csv_delivery(spark, source, target.uri, second_delivery)
    assert rows_of(stored(target, CREATURES.name), "id") == [(1,), (2,)]
    assert rows_of(
        merge_csv_delivery(spark, source, target.uri, second_delivery), "id"
    ) == [(1,), (2,), (3,)]


def test_slicing_keeps_dark_and_steel_weakness_separate_and_overwrites_on_rerun(
    spark, inbox, target
):
    source = add_file(
        inbox, CREATURES, [make_creature(1, dark_weakness=2.0, steel_weakness=0.5)]
    )
    for _ in range(2):
        slice_wide_table(spark, source, target.uri)
    assert all(
        stored(target, table.name).columns == table.columns
        for table in (BASE, FULL_BATTLE, REPRO)
    )
    assert rows_of(
        stored(target, FULL_BATTLE.name), "dark_weakness", "steel_weakness"
    ) == [(2.0, 0.5)]
    assert rows_of(register_source_tables(spark, target.uri), "row_count") == [(1,)] * 3


def test_write_slices_writes_nothing_when_column_is_missing(spark, target):
    with pytest.raises(SchemaError, match="egg_cycles"):
        write_slices(
            make_creatures_df(spark, [make_creature(1)]).drop("egg_cycles"), target
        )
    assert not target.exists()


def test_source_registration_is_idempotent(spark, inbox, target):
    source = add_creatures(
        inbox, [make_creature(1), make_creature(1), make_creature(None)]
    )
    listings = [
        rows_of(register_source_tables(spark, source, target.uri, "north", buckets))
        for buckets in (None, 2)
    ]
    assert listings[0] == listings[1]
    assert rows_of(spark.table("north.raw_repro"), "id") == [(None,), (1,), (1,)]


def test_source_registration_fails_on_undeclared_columns(spark, inbox, target):
    for table in (
        BASE,
        FULL_BATTLE,
        replace(REPRO, types={**REPRO.types, "nest": StringType()}),
    ):
        source = add_file(inbox, table, [make_creature(1)])
    with pytest.raises(
        SchemaError, match=r"raw_repro has the undeclared columns \['nest'\]"
    ):
        register_source_tables(spark, source, target.uri)
    assert not (target / BASE.name).exists()
