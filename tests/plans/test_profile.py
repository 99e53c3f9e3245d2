from dataclasses import replace

import pytest

from bestiary.operators.joins import lookup_join
from bestiary.plans.profile.build import FRAME_RULES, SQL_RULES, build_profile
from bestiary.plans.profile.labelled import publish_labelled_tables
from bestiary.plans.profile.parity import rejoin_metrics_by_id
from bestiary.plans.profile.validated import (
    QUARANTINE_TABLE,
    VALIDATED_TABLE,
    publish_validated_profile,
)
from bestiary.schemas import BASE, BATTLE
from bestiary.session import session_settings
from tests.builders import (
    add_creatures,
    add_file,
    make_creature,
    make_creatures_df,
    delete,
    make_sized_creature,
)
from tests.comparison import rows_of, stored


@pytest.mark.parametrize(
    ("rules", "ranks"),
    [(FRAME_RULES, [2, 3, 4, 5, None, 1]), (SQL_RULES, [3, 4, 4, 6, 1, 1])],
)
def test_dataframe_and_sql_rules_rank_ties_nulls_and_zero_heights_differently(
    spark, rules, ranks
):
    weights = ["30.0", "20.0", "20.0", "10.0", None]
    creatures_df = make_creatures_df(
        spark,
        [
            *(make_sized_creature(id, weight) for id, weight in enumerate(weights)),
            make_sized_creature(5, "1.0", "0.00"),
        ],
    )
    assert rows_of(build_profile(creatures_df, rules), "id", "bmi_rank") == list(
        enumerate(ranks)
    )


def test_rejoined_row_count_is_null_on_int64_overflow(spark, inbox):
    source = add_creatures(inbox, [make_creature(1), make_creature(2)])
    add_file(inbox, BASE, [make_creature(1)] * 60_000)
    assert rows_of(rejoin_metrics_by_id(spark, source), "id", "copies") == [
        (1, None),
        (2, 1),
    ]


def test_validated_profile_quarantines_invalid_source_rows_with_reason(
    spark, inbox, target
):
    rows = [
        make_creature(1),
        make_creature(1),
        make_creature(2),
        make_sized_creature(3, "0.0"),
        make_creature(4, gen=2),
        make_creature(None),
    ]
    source = add_creatures(inbox, rows)
    add_file(inbox, BATTLE, [make_creature(2, hp=1), make_creature(5)])
    publish_validated_profile(spark, source, target.uri)

    assert rows_of(
        stored(target, VALIDATED_TABLE), "name", "egg_cycles", "bmi_rank"
    ) == [("Creature 1", 20, 1)]
    quarantine_counts = rows_of(
        stored(target, QUARANTINE_TABLE).groupBy("id", "reason").count()
    )
    assert quarantine_counts == [
        (None, "null_id", 3),
        (2, "conflict", 4),
        (3, "bad_measure", 3),
        (5, "incomplete", 1),
    ]


def test_valid_rows_are_not_shuffled_when_quarantine_is_too_large_to_broadcast(
    spark, inbox, target, monkeypatch
):
    invalid_ids = range(-500, 500, 20)
    join_input_counts = []
    rows = [
        (
            make_sized_creature(id, "1.0", "0.00")
            if id in invalid_ids
            else make_creature(id)
        )
        for id in range(-500, 500)
    ]
    source = add_creatures(inbox, [*rows, rows[0], make_creature(None)])

    def spy_lookup_join(source_df, *args):
        join_input_counts.append(source_df.count())
        return lookup_join(source_df, *args)

    monkeypatch.setattr("bestiary.plans.profile.validated.lookup_join", spy_lookup_join)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        publish_validated_profile(spark, source, target.uri)
    quarantine_counts = rows_of(
        stored(target, QUARANTINE_TABLE).groupBy("id", "reason").count()
    )
    assert quarantine_counts == [
        (None, "null_id", 3),
        *((id, "bad_measure", 6 if id == -500 else 3) for id in invalid_ids),
    ]
    assert 156 <= sum(join_input_counts) < 400
