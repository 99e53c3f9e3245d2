import pytest

from bestiary.operators.shape import rename
from bestiary.plans.profile.preview import _diff_profiles, preview_model_edit
from bestiary.plans.profile.sql_models import (
    METADATA_TABLE,
    PROFILE_TABLE,
    VIEWS,
    model_build_metadata,
    publish_sql_profile,
)
from bestiary.schemas import HEADER_NAMES, REFRESH_SOURCES
from bestiary.session import HOT_KEY_ROWS_SETTING, session_settings
from bestiary.sinks.catalog import Labels, Namespace
from bestiary.sinks.versioned import VersionedTable
from tests.builders import (
    add_creatures,
    make_creature,
    make_creatures_df,
    make_df,
    make_sized_creature,
)
from tests.comparison import (
    assert_same_rows,
    largest_task_share,
    get_query_plan,
    rows_of,
    count_shuffled_rows,
    stored,
)


def test_metric_views_match_profile_table(spark, odd_source, target):
    profile_df = publish_sql_profile(spark, odd_source, target.uri, "marts")
    table_types = {
        table.name: table.tableType for table in spark.catalog.listTables("marts")
    }
    assert [table_types[name] for name in VIEWS] == ["VIEW"] * 10
    assert [
        table_type
        for name, table_type in table_types.items()
        if name.startswith(f"{PROFILE_TABLE}_")
    ] == ["EXTERNAL"]
    assert sorted(spark.table(f"marts.{PROFILE_TABLE}").inputFiles()) == sorted(
        stored(target, PROFILE_TABLE).inputFiles()
    )
    for name in ("filtered", "bmi", "bmi_rank", "hatch", "stats"):
        view_df = spark.table(f"marts.{name}")
        assert_same_rows(view_df, profile_df.select(view_df.columns))


def test_narrow_projection_of_joined_view_does_not_broadcast_sources(
    spark, inbox, target
):
    publish_sql_profile(
        spark,
        add_creatures(inbox, [make_creature(1), make_creature(2)]),
        target.uri,
        "narrow",
    )
    ids_df = spark.table("narrow.joined").select("id")
    assert rows_of(ids_df) == [(1,), (2,)]
    assert "BroadcastHashJoin [id#" not in get_query_plan(
        ids_df
    ) and "SortMergeJoin [id#" in get_query_plan(ids_df)


def test_generation_filter_is_pushed_down_without_affecting_upstream_row_counts(
    any_spark, inbox, target
):
    rows = [
        make_creature(1),
        make_creature(2, gen=2),
        make_creature(3, gen=None),
        make_creature(None),
        make_creature(4),
        make_creature(4, gen=2),
    ]
    metadata_df = model_build_metadata(
        any_spark, add_creatures(inbox, rows), target.uri
    )
    counts = dict(rows_of(metadata_df, "model_name", "row_count"))
    assert [
        counts[model] for model in ("base", "joined", "filtered", PROFILE_TABLE)
    ] == [6, 11, 5, 5]
    with session_settings(target.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(gen,1)" in get_query_plan(Namespace(target).read("filtered"))


def test_bmi_ranking_shuffles_only_rows_with_rare_values(spark, inbox, target):
    weights = [
        *["500.0"] * 4000,
        *(f"{kilograms}.0" for kilograms in range(100, 0, -1)),
    ]
    rows = [
        make_sized_creature(0, None),
        *(
            make_sized_creature(id, weight)
            for id, weight in enumerate(weights, start=1)
        ),
        make_sized_creature(None, "900.0"),
    ]
    source = add_creatures(inbox, [*rows, *[make_sized_creature(5000, "0.0")] * 2])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_rows = count_shuffled_rows(
            spark, lambda: publish_sql_profile(spark, source, target.uri)
        )
    common_bmi_ranks = [(id, 2) for id in range(1, 4001)]
    rare_bmi_ranks = [(id, id + 1) for id in range(4001, 4101)]
    assert rows_of(stored(target, PROFILE_TABLE), "id", "bmi_rank") == [
        (0, 1),
        *common_bmi_ranks,
        *rare_bmi_ranks,
        *[(5000, 4102)] * 8,
    ]
    assert shuffled_rows < (len(REFRESH_SOURCES) + 0.5) * len(rows)


def test_supports_catalog_sources_with_raw_column_names(spark, target):
    raw_namespace = Namespace(target / "raw")
    creatures_df = make_creatures_df(spark, [make_creature(1, sp_attack=65)])
    for table in REFRESH_SOURCES:
        raw_column_names = {
            name: HEADER_NAMES.get(name, name.upper()) for name in table.columns
        }
        raw_namespace.publish_table(
            table.name,
            rename(creatures_df.select(table.columns), raw_column_names),
            Labels("As delivered."),
        )
    profile_df = publish_sql_profile(
        spark, f"catalog:{raw_namespace.name}", target.uri, "renaming"
    )
    assert "Sp. Attack" in spark.table("renaming.joined").columns
    assert "sp_attack" in spark.table("renaming.renamed").columns
    assert rows_of(profile_df, "id", "sp_attack", "base_stats") == [(1, 65, 315)]


def test_supports_source_tables_with_multiple_appends(spark, target):
    for table in REFRESH_SOURCES:
        for id in (1, 2):
            VersionedTable(target / table.name).append(
                make_creatures_df(spark, [make_creature(id)]).select(table.columns)
            )
    assert rows_of(publish_sql_profile(spark, target.uri), "id") == [(1,), (2,)]


def test_rebuild_overwrites_table_and_retains_metadata_per_build(spark, inbox, target):
    source = add_creatures(inbox, [make_creature(1)])
    publish_sql_profile(spark, source, target.uri)
    add_creatures(inbox, [make_creature(2), make_creature(3, gen=2)])
    counts = dict(
        rows_of(
            model_build_metadata(spark, source, target.uri), "model_name", "row_count"
        )
    )

    assert (
        counts["joined"],
        counts["filtered"],
        stored(target, PROFILE_TABLE).count(),
    ) == (3, 2, 2)
    builds_df = (
        stored(target, METADATA_TABLE)
        .where(f"model_name = '{PROFILE_TABLE}'")
        .groupBy("build_id", "row_count")
        .count()
    )
    assert rows_of(builds_df, "row_count", "count") == [(1, 44), (2, 44)]


def test_joined_view_distributes_hot_key_duplicates_across_tasks(spark, inbox, target):
    source = add_creatures(inbox, [make_creature(1), *[make_creature(7, gen=2)] * 60])
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        counts = dict(
            rows_of(
                model_build_metadata(spark, source, target.uri, "skewed"),
                "model_name",
                "row_count",
            )
        )
    assert (counts["joined"], counts["bmi_rank"]) == (1 + 60**3, 1)
    assert largest_task_share(spark.table("skewed.joined").select("id")) < 0.3


@pytest.mark.parametrize(
    ("edits", "changes"),
    [
        ({}, []),
        (
            {
                "bmi": "SELECT ${carried}, -double(weight_kilograms) AS bmi FROM ${creatures} AS creature"
            },
            [
                (1, "bmi", 10, -10),
                (1, "bmi_rank", 28, 1),
                (2, "bmi", 20, -20),
                (2, "bmi_rank", 1, 2),
            ],
        ),
        (
            {"filtered": "SELECT *, id AS extra FROM ${renamed}"},
            [(1, "extra", None, 1), (2, "extra", None, 2)],
        ),
    ],
)
def test_model_edit_applies_to_preview_table_with_hot_key(
    spark_at_scale, inbox, target, edits, changes
):
    source = add_creatures(
        inbox, [make_creature(1), *[make_sized_creature(2, "20.0")] * 3]
    )
    assert (
        rows_of(preview_model_edit(spark_at_scale, source, target.uri, edits=edits))
        == changes
    )
    live_namespace = Namespace(target)
    assert (
        set(rows_of(live_namespace.read("bmi")))
        == set(rows_of(live_namespace.read(PROFILE_TABLE), "id", "bmi"))
        == {(1, 10), (2, 20)}
    )


def test_metric_edit_preview_joins_sources_once(spark, inbox):
    source = add_creatures(
        inbox, [make_creature(1), *(make_creature(id, gen=2) for id in range(2, 2000))]
    )
    baseline_shuffled_rows = count_shuffled_rows(
        spark, lambda: publish_sql_profile(spark, source)
    )
    assert (
        count_shuffled_rows(spark, lambda: preview_model_edit(spark, source).collect())
        < 1.5 * baseline_shuffled_rows
    )


def test_edit_upstream_of_join_affects_only_preview_table(spark, inbox, target):
    source = add_creatures(
        inbox,
        [
            make_creature(1),
            make_creature(1),
            make_creature(2, egg_steps=None),
            make_creature(None),
        ],
    )
    doubled_steps_sql = "SELECT id, capturing_rate, gender_male_ratio, 2 * egg_steps AS egg_steps, egg_cycles FROM ${raw_repro}"
    changes_df = preview_model_edit(
        spark, source, target.uri, edits={"repro": doubled_steps_sql}
    )
    assert rows_of(changes_df) == [
        (1, "egg_hatch_time", 52, 103),
        (1, "egg_steps", 5120, 10240),
    ]
    assert rows_of(stored(target, PROFILE_TABLE), "id", "egg_steps") == [
        *[(1, 5120)] * 8,
        (2, None),
    ]


def test_diff_shuffles_each_row_once_regardless_of_changed_column_count(spark):
    ids_df = spark.range(1000, numPartitions=2)
    live_df, preview_df = (
        ids_df.selectExpr("id", *(f"id + {offset} AS {name}" for name in "abc"))
        for offset in (0, 1)
    )
    # Each task also shuffles one row of checksums.
    assert count_shuffled_rows(
        spark, lambda: _diff_profiles(live_df, preview_df).collect()
    ) == 2 * (1000 + 2)


def test_diff_compares_value_sets_including_null_duplicate_and_missing_ids(any_spark):
    nan = float("nan")
    large_int = 2**53
    schema = "id bigint, x double, n bigint, `a.b` string"
    rows_by_id = {
        None: ([(1.0, 1, "a")], [(2.0, 1, "a")]),
        1: ([(nan, large_int, None)], [(nan, large_int + 1, "null")]),
        2: ([(0.0, None, "a")] * 2, [(-0.0, None, "a")]),
        3: ([(None, None, None)], []),
        4: ([(1.0, 1, "a"), (2.0, 2, "b")], [(1.0, 2, "b"), (2.0, 1, "a")]),
        5: (
            [(1.0, 1, "a"), (2.0, 1, "a"), (3.0, None, "a")],
            [(1.0, 1, "a"), (3.0, 1, "a")],
        ),
        6: ([(None, 1, "a")], [(0.0, 1, "a")]),
    }
    live_df, preview_df = (
        make_df(
            any_spark,
            [(id, *row) for id, rows in rows_by_id.items() for row in rows[side]],
            schema,
        )
        for side in (0, 1)
    )
    assert rows_of(_diff_profiles(live_df, preview_df)) == [
        (None, "x", 1, 2),
        (1, "a.b", None, None),
        (1, "n", large_int, large_int),
        (3, "a.b", None, None),
        (3, "id", 3, None),
        (3, "n", None, None),
        (3, "x", None, None),
        (5, "n", 1, 1),
        (5, "x", 3, 3),
        (6, "x", None, 0),
    ]
