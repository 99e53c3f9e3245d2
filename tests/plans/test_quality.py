from decimal import Decimal

import pytest

from bestiary.expected import load_expected_sql
from bestiary.plans.monitoring.schemas import VERDICTS_TABLE, schema_change_check
from bestiary.plans.quality.units import repair_measures, unit_consistency_check
from bestiary.plans.quality.values import VIOLATIONS_TABLE, value_rule_checks
from bestiary.plans.quality.weaknesses import (
    mislabelled_column_scan,
    repair_battle_weaknesses,
)
from bestiary.schemas import (
    ASSET_RUNS,
    BASE,
    BATTLE,
    CREATURES,
    FULL_BATTLE,
    WEAKNESSES,
    SchemaError,
)
from bestiary.sources.tables import read_table
from tests.builders import (
    add_creatures,
    add_file,
    make_asset_run,
    make_creature,
    make_sized_creature,
)
from tests.comparison import (
    assert_same_rows,
    rows_of,
    run_sql,
    count_shuffled_rows,
    stored,
)


def test_value_rule_checks_store_every_violation(spark, inbox, target):
    rows = [
        make_creature(1, gen=10, type_1="water"),
        make_creature(None, fire_weakness=float("nan")),
        make_creature(3, hp=None),
    ]
    value_rule_checks(spark, add_creatures(inbox, rows), target.uri)
    assert rows_of(stored(target, VIOLATIONS_TABLE)) == [
        ("raw_base", 1, "gen", "10"),
        ("raw_battle", None, "fire_weakness", "NaN"),
        ("raw_battle", 1, "type_1", "water"),
    ]


def test_repair_leaves_only_unexplained_unit_mismatches(spark, inbox, target):
    rows = [
        make_sized_creature(1, "22.0", "100.00"),
        make_sized_creature(2, None, "0.00"),
        make_sized_creature(3, "15.0"),
        make_sized_creature(4, None, weight_pounds=None),
    ]
    repairs_df = repair_measures(spark, add_file(inbox, BASE, rows), target.uri)
    assert rows_of(repairs_df, "id", "cause") == [
        (1, "centimetres"),
        (1, "pounds"),
        (2, "missing"),
        (2, "not_positive"),
    ]
    weights = dict(rows_of(stored(target, BASE.name), "id", "weight_kilograms"))
    assert weights == {
        1: Decimal("10.0"),
        2: Decimal("10.0"),
        3: Decimal("15.0"),
        4: None,
    }
    assert rows_of(unit_consistency_check(spark, target.uri), "id") == [(3,)]
    assert repair_measures(spark, target.uri).isEmpty()


def test_mislabelled_column_is_detected_and_repaired_to_match_wide_table(
    spark, data_dir, target
):
    source = str(data_dir / "sf0.01")
    mislabelled_df = mislabelled_column_scan(spark, source).where("mislabelled")
    assert rows_of(mislabelled_df, "column_name", "best_source") == [
        ("steel_weakness", "dark_weakness")
    ]

    repaired_df = repair_battle_weaknesses(spark, source, target.uri)
    wide_df = read_table(spark, source, CREATURES)
    match_count = repaired_df.join(
        wide_df, ["id", "dark_weakness", "steel_weakness"], "semi"
    ).count()
    assert match_count > 0.95 * repaired_df.join(wide_df, "id", "semi").count()
    assert stored(target, BATTLE.name).columns == FULL_BATTLE.columns
    with pytest.raises(SchemaError, match="faulty cuts"):
        repair_battle_weaknesses(spark, target.uri)


def test_scan_counts_ten_billion_duplicate_pairs_without_materialising_them(
    spark, inbox
):
    for table in (BATTLE, CREATURES):
        source = add_file(inbox, table, [make_creature(1)] * 100_000)
    assert set(
        rows_of(mislabelled_column_scan(spark, source), "pairs", "own_matches")
    ) == {(10**10, 10**10)}


def test_scan_shuffles_each_row_once_regardless_of_value_count(spark, inbox):
    rows = [
        make_creature(
            id, **{name: id + index / 32 for index, name in enumerate(WEAKNESSES)}
        )
        for id in range(1000)
    ]
    source = add_creatures(inbox, rows)
    rows_read = 2 * len(rows)
    # Each id is also shuffled separately to compute its row count.
    assert (
        count_shuffled_rows(
            spark, lambda: mislabelled_column_scan(spark, source).collect()
        )
        < 2.5 * rows_read
    )


def test_scan_handles_null_nan_and_negative_zero_for_hot_and_regular_keys(
    any_spark, inbox
):
    values = [None, float("nan"), 0.0, -0.0, 2.0, float("inf")]
    variants = [
        {"fire_weakness": fire, "steel_weakness": steel}
        for fire in values
        for steel in values
    ]
    variants = [dict.fromkeys(WEAKNESSES), *variants]
    rows = [make_creature(id, **variant) for id in (None, -1) for variant in variants]
    rows += [
        make_creature(index // 3, **variant) for index, variant in enumerate(variants)
    ]
    add_file(inbox, BATTLE, [*rows, make_creature(100), *[make_creature(101)] * 40])
    source = add_file(
        inbox, CREATURES, [*rows, make_creature(101), *[make_creature(102)] * 40]
    )
    expected = run_sql(load_expected_sql()["mislabelled_column_scan"], source)
    assert_same_rows(mislabelled_column_scan(any_spark, source), expected)


def test_schema_change_check_stores_verdict_for_every_built_asset(spark, inbox, target):
    int32_schema = {"id": "Int32"}
    int64_schema = {"id": "Int64"}
    asset_runs = [
        make_asset_run(1, 1, 1, int32_schema),
        make_asset_run(2, 1, 2, int64_schema),
        make_asset_run(3, 2, 1, int64_schema),
        make_asset_run(4, 3, 1, None),
    ]
    changes_df = schema_change_check(
        spark, add_file(inbox, ASSET_RUNS, asset_runs), target.uri
    )
    assert rows_of(changes_df) == [(1, "id", "retyped", "Int32", "Int64", 2)]
    assert rows_of(stored(target, VERDICTS_TABLE), "asset_id", "verdict") == [
        (1, "warn"),
        (2, "pass"),
    ]
