"""Small test cases with hand-computed expected results, for jobs that are otherwise tested only against SQL."""

import math
from decimal import Decimal

import pytest

from bestiary.jobs import JOBS
from bestiary.schemas import (
    ASSET_DEPS,
    ASSET_RUNS,
    ASSETS,
    BASE,
    BATTLE,
    CHANGES,
    CREATURES,
    CSV_RECORDS,
    REPRO,
    STATS,
)
from tests.builders import (
    HEADER,
    START_TIME,
    add_creatures,
    add_file,
    make_asset_run,
    make_creature,
    delete,
    make_csv_records,
    make_change,
    hours_after_start,
    make_sized_creature,
)
from tests.comparison import rows_of, stored

HALF_HEIGHT = make_sized_creature(2, "5.0", "0.50")
BMI_CREATURES = [
    make_sized_creature(1, "20.0"),
    HALF_HEIGHT,
    make_sized_creature(3, "30.0"),
    make_sized_creature(4, None),
    make_sized_creature(5, "1.0", "0.00"),
]


@pytest.fixture
def result(spark, inbox):
    return lambda job, *columns: rows_of(JOBS[job](spark, str(inbox)), *columns)


def add_assets(inbox, dependencies, pii_tag=None):
    ids = {id for edge in dependencies for id in edge}
    assets = [
        {"asset_id": id, "asset_name": f"t{id}", "domain_tag": "catalogue"}
        for id in ids
    ]
    add_file(
        inbox,
        ASSETS,
        [row | {"pii_tag": (pii_tag or {}).get(row["asset_id"])} for row in assets],
    )
    add_file(
        inbox,
        ASSET_DEPS,
        [
            {"asset_id": downstream, "upstream_id": upstream}
            for downstream, upstream in dependencies
        ],
    )


def make_failed_run(event_id, asset_id, hour, **overrides):
    return make_asset_run(event_id, asset_id, hour, None, status="failure", **overrides)


def test_first_edit_is_compared_with_release(inbox, result):
    add_file(
        inbox,
        CREATURES,
        [
            make_creature(1),
            make_creature(2),
            make_creature(2),
            make_creature(3),
            make_creature(3, hp=1),
        ],
    )
    first_changes = [
        make_change(id, make_creature(id, speed=9), 1) for id in (1, 2, 3, 4)
    ]
    later_changes = [
        make_change(5, make_creature(1, name="New"), 2),
        delete(6, 2, 2),
        make_change(7, make_creature(2, gen=5), 3),
    ]
    add_file(inbox, CHANGES, first_changes + later_changes + first_changes)
    assert result("column_edit_counts") == [
        ("name", 1, 1, False),
        ("speed", 3, 2, True),
    ]


def test_change_delays_are_bucketed(inbox, result):
    changes = [
        make_change(change_id, make_creature(1), 1, received_hour)
        for change_id, received_hour in enumerate([0.5, 1, 3, 4])
    ]
    add_file(inbox, CHANGES, changes * 2)
    day = START_TIME.date()
    assert result("change_delay_report") == [
        (day, "day", 2, 1.0),
        (day, "early", 1, 0.25),
        (day, "minute", 1, 0.5),
    ]


def test_stale_assets_excludes_asset_whose_last_attempt_failed(inbox, result):
    add_assets(inbox, [(2, 1), (3, 1), (4, 1)])
    builds = [
        make_asset_run(1, 2, 0, None),
        make_asset_run(2, 3, 0, None),
        make_asset_run(3, 1, 1, None),
        make_asset_run(4, 4, 2, None),
    ]
    add_file(
        inbox, ASSET_RUNS, [*builds, make_failed_run(5, 3, 2), make_failed_run(6, 1, 3)]
    )
    assert result("stale_assets") == [(2, START_TIME, 1, 1, 3960)]


def test_run_summary_reports_recovered_failed_and_clean_runs(inbox, result):
    first_run_attempts = [
        make_failed_run(1, 1, 0, error_text="Disk full\nat line 1"),
        make_asset_run(2, 1, 0.4, None),
        make_asset_run(3, 2, 0.9, None),
    ]
    add_file(
        inbox,
        ASSET_RUNS,
        [
            *first_run_attempts,
            make_failed_run(4, 1, 2, run_id=2),
            make_asset_run(5, 1, 3, None, run_id=3),
        ],
    )
    assert result("refresh_run_summary") == [
        (1, START_TIME, 3600, 2, 0, 1, "recovered", 1, "Disk full"),
        (2, hours_after_start(2), 360, 0, 1, 0, "failed", 1, None),
        (3, hours_after_start(3), 360, 1, 0, 0, "clean", None, None),
    ]


def test_old_builds_without_downstream_dependents_expire(inbox, result):
    add_assets(inbox, [(2, 1), (3, 2), (3, 3)])
    asset_build_hours = [
        (1, 0),
        (1, 1),
        (2, 1.1),
        (3, 3),
        (2, 4),
        (1, 3.95),
        (1, 26),
        (1, 27),
        (1, 49),
    ]
    add_file(
        inbox,
        ASSET_RUNS,
        [
            *(
                make_asset_run(n, *build, None)
                for n, build in enumerate(asset_build_hours)
            ),
            make_failed_run(9, 1, 50),
        ],
    )
    expected_verdicts = (
        "expired needed needed current current expired expired recent current"
    )
    assert result("expired_builds", "event_id", "verdict") == list(
        enumerate(expected_verdicts.split())
    )


def test_derives_schema_versions_ddl_and_refresh_gaps_from_run_log(inbox, result):
    add_assets(inbox, [(1, 1)])
    initial_schema = {"id": "Int64"}
    evolved_schema = {"id": "Decimal(9,2)", 'a"b': "Object"}
    builds = [
        make_asset_run(1, 1, 0, initial_schema),
        make_asset_run(2, 1, 1, initial_schema),
        make_asset_run(4, 1, 4, evolved_schema),
    ]
    add_file(inbox, ASSET_RUNS, [*builds, make_failed_run(3, 1, 2)])
    versions = result(
        "schema_drift_history", "version_no", "builds", "pairs_added", "pairs_removed"
    )
    assert versions == [(1, 2, None, None), (2, 1, 2, 1)]
    assert result("ddl_from_schema") == [
        (1, 'CREATE OR REPLACE TABLE t1 ("id" DECIMAL(9,2),"a""b" VARIANT);', 1)
    ]
    assert result("missed_refresh_gaps") == [
        (1, hours_after_start(2), hours_after_start(4), 2, 1)
    ]


def test_pii_is_traced_to_nearest_source(inbox, result):
    add_assets(
        inbox,
        [(2, 1), (3, 2), (4, 3), (4, 5), (2, 4), (1, 6)],
        pii_tag={1: "True", 5: "true", 2: "false"},
    )
    assert result("pii_tag_lineage", "asset_id", "hops", "source_asset_id") == [
        (2, 1, 1),
        (3, 2, 1),
        (4, 1, 5),
    ]


def test_csv_load_report_resent_files_and_schema_inference(inbox, result):
    # The malformed records are synthetic test data.
    records = [make_creature(7), make_creature(8, hp="many"), '9,"cut', "10,short"]
    add_file(
        inbox,
        CSV_RECORDS,
        make_csv_records(
            {"a": [HEADER, *records], "b": ["id", *records], "c": ["", *records[::-1]]}
        ),
    )
    assert result("csv_load_report") == [
        (name, name == "a", 4, 1, 1, 1, 1) for name in "abc"
    ]
    assert result("resent_files") == [("b", "a", 4, 2)]
    inferred_types = dict(result("infer_csv_schema", "field_position", "inferred_type"))
    assert [inferred_types[position] for position in (1, 2, 3, 10, 15)] == [
        "integer",
        "string",
        "number",
        "boolean",
        "string",
    ]


def test_ordinal_and_competition_bmi_ranks(inbox, result):
    add_creatures(inbox, BMI_CREATURES)
    expected_ordinal_ranks = [(1, 3), (2, 4), (3, 2), (4, None), (5, 1)]
    assert result("bmi_ordinal_rank", "id", "bmi_rank") == expected_ordinal_ranks
    assert (
        result("hourly_refresh_with_restart", "id", "bmi_rank")
        == expected_ordinal_ranks
    )
    assert result("bmi_competition_rank") == [
        (1, 20, 4),
        (2, 20, 4),
        (3, 30, 3),
        (4, None, 1),
        (5, None, 1),
    ]
    expected_parity = [
        (1, -1, "tie"),
        (2, 0, "tie"),
        (3, -1, "plain"),
        (4, None, "null_input"),
        (5, 0, "zero_height"),
    ]
    assert (
        result("profile_parity_report", "id", "rank_gap", "row_case") == expected_parity
    )
    assert result("top_bmi_per_type", "id", "bmi_rank", "group_size") == [
        (1, 2, 3),
        (2, 2, 3),
        (3, 1, 3),
    ]


def test_row_metrics_and_csv_round_trip(inbox, result):
    add_creatures(
        inbox,
        [
            make_sized_creature(1, "1.0", "0.00", egg_steps=101, name=""),
            make_sized_creature(2, None, hp=None, egg_steps=-50),
        ],
    )
    assert result("row_metrics_all_creatures") == [
        (1, 300, 2, None, math.inf),
        (2, None, 0, None, None),
    ]
    assert result("csv_export_reload", "id", "name", "hp") == [
        (1, "", 50),
        (2, "Creature 2", None),
    ]


def test_hatch_time_ranks_and_distribution(inbox, result):
    add_creatures(
        inbox,
        [
            make_creature(id, egg_steps=steps)
            for id, steps in enumerate([101, 200, 5, None])
        ],
    )
    assert result("hatch_time_ranks") == [
        (0, 2, 1, 2),
        (1, 2, 2, 2),
        (2, 1, 3, 4),
        (3, None, None, 1),
    ]
    assert result("hatch_time_distribution") == [
        (1, None, 1, 45, 1.0),
        (1, 1, 1, 45, 0.25),
        (1, 2, 2, 45, 0.75),
    ]


def test_duplicate_and_missing_join_keys(inbox, result):
    add_creatures(
        inbox,
        [make_creature(1), make_creature(2), make_creature(3), make_creature(None)],
    )
    add_file(
        inbox,
        BASE,
        [make_creature(2), make_creature(3, name="Other"), make_creature(4)],
    )
    add_file(inbox, REPRO, [make_creature(2)])
    assert result("join_three_sources", "id") == [
        (1,),
        (2,),
        (2,),
        (2,),
        (2,),
        (3,),
        (3,),
    ]
    expected_problems = [
        (None, 0, "null_id"),
        (2, 4, "copies"),
        (3, 2, "conflict"),
        (4, 0, "missing"),
    ]
    assert (
        result("source_key_audit", "id", "joined_rows", "problem") == expected_problems
    )
    assert result("release_diff") == [
        ("raw_base", 3, "changed", "name"),
        ("raw_base", 4, "removed", None),
    ]
    profiles = result("column_profile")
    assert ("raw_base", "id", 1, 7, 1, 4, 1.0, 4.0, None) in profiles
    assert ("raw_base", "name", 2, 7, 0, 6, None, None, 13) in profiles


def test_weaknesses_and_counters(inbox, result):
    fire_creature = make_creature(4, type_1=" FIRE", speed=60, gen=1, is_legendary=True)
    add_creatures(
        inbox,
        [
            make_creature(1, fire_weakness=2.0),
            make_creature(2, fire_weakness=2.0, speed=70),
            make_creature(3),
            fire_creature,
        ],
    )
    assert result("weakness_consistency_check") == [
        (3, "Water", None, "fire_weakness", 1.0, 2.0, 2)
    ]
    assert ("water", "fire", 3, 0, 0, 2, pytest.approx(5 / 3)) in result(
        "weakness_by_type"
    )
    assert result("counter_counts", "id", "faster_rows", "counters") == [
        (1, 2, 1),
        (2, 0, 0),
        (3, 2, 0),
        (4, 1, 0),
    ]
    summary = result("type_generation_summary")
    assert len(summary) == 6 and summary[0] == (
        "all",
        None,
        None,
        4,
        1,
        307.5,
        10.0,
        52,
    )


def test_total_overflowing_bigint_is_ranked_but_reported_as_null(inbox, result):
    overflow_creature = make_creature(3, **dict.fromkeys(STATS, 2**62))
    add_file(
        inbox,
        BATTLE,
        [
            make_creature(1),
            make_creature(2),
            overflow_creature,
            make_creature(4, hp=1),
            make_creature(5, hp=None),
        ],
    )
    expected_ranks = [
        (1, 300, 4, 2, 0.75),
        (2, 300, 4, 2, 0.75),
        (3, None, 4, 1, 1.0),
        (4, 251, 4, 4, 0.25),
    ]
    assert result("stat_percentile_in_type") == [
        (id, "Water", *metrics) for id, *metrics in expected_ranks
    ]


def test_rank_movers(inbox, result):
    add_file(
        inbox,
        BASE,
        [
            make_sized_creature(1, "90.0"),
            make_sized_creature(2, "20.0"),
            make_sized_creature(3, "10.0"),
            make_sized_creature(4, "5.0"),
        ],
    )
    add_file(
        inbox,
        CREATURES,
        [
            make_sized_creature(1, "90.0"),
            HALF_HEIGHT,
            make_sized_creature(3, "30.0"),
            make_sized_creature(5, "1.0"),
        ],
    )
    expected_movements = [
        (1, 0, "same"),
        (2, -1, "displaced"),
        (3, 1, "remeasured"),
        (4, None, "left"),
        (5, None, "entered"),
    ]
    assert (
        result("bmi_rank_movers", "id", "places_gained", "movement")
        == expected_movements
    )


def test_bmi_outliers_fall_outside_iqr_fences(inbox, result):
    weights = ["6.9", "10.0", "10.0", "11.0", "11.0", "12.0", "15.0", "15.1"]
    add_file(
        inbox,
        CREATURES,
        [make_sized_creature(id, weight) for id, weight in enumerate(weights)],
    )
    expected_outliers = [
        (0, "Water", Decimal("6.9"), 10, 12, "low"),
        (7, "Water", Decimal("15.1"), 10, 12, "high"),
    ]
    assert result("bmi_outliers_by_type") == expected_outliers


def test_ability_summary_finds_top_co_occurring_ability(inbox, result):
    ability_lists = ["['C', 'B', 'x']", "b, c, d", "d, x", "D, X, a", "a", None]
    add_file(
        inbox,
        BATTLE,
        [make_creature(id, abilities=text) for id, text in enumerate(ability_lists)],
    )
    expected = [
        ("a", 2, 1, "d"),
        ("b", 2, 0, "c"),
        ("c", 2, 0, "b"),
        ("d", 3, 0, "x"),
        ("x", 3, 0, "d"),
    ]
    assert (
        result("ability_summary", "ability", "holders", "sole_holders", "top_partner")
        == expected
    )


def test_long_overlapping_ability_lists_avoid_pairwise_explosion(inbox, result):
    shared_abilities = [f"i{i:05d}" for i in range(40_000)]
    add_file(
        inbox,
        BATTLE,
        [
            make_creature(id, abilities=",".join([*shared_abilities, unique_ability]))
            for id, unique_ability in enumerate("az")
        ],
    )
    expected = dict.fromkeys([*shared_abilities, "a", "z"], shared_abilities[0]) | {
        shared_abilities[0]: shared_abilities[1]
    }
    assert dict(result("ability_summary", "ability", "top_partner")) == expected


def test_repair_preserves_columns_added_to_base_table(spark, inbox, target):
    base_df = spark.read.parquet(
        f"{add_file(inbox, BASE, [make_sized_creature(1, None)])}/raw_base.parquet"
    )
    base_df.selectExpr("*", "'Fen' AS habitat").write.parquet(
        f"{inbox}/wider/raw_base.parquet"
    )
    JOBS["repair_measures"](spark, f"{inbox}/wider", target.uri)
    assert rows_of(stored(target, BASE.name), "weight_kilograms", "habitat") == [
        (10, "Fen")
    ]
