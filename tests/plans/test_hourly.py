import pytest

from bestiary.plans.monitoring.freshness import row_count_jumps
from bestiary.plans.monitoring.lineage import rebuild_after_failure
from bestiary.plans.monitoring.schemas import ddl_from_schema
from bestiary.plans.profile.hourly import hourly_refresh, utc_hour
from bestiary.plans.profile.step_log import (
    STEPS,
    expired_steps,
    publish_step_log,
    read_step_log,
    step_check_report,
)
from bestiary.schemas import BASE
from tests.builders import add_creatures, add_file, make_creature
from tests.comparison import rows_of, stored
from tests.faults import crash_before_commit

NINE = "2025-10-26T09"
TEN = "2025-10-26T10"
ELEVEN = "2025-10-26T11"


def test_written_but_uncommitted_step_is_rerun(spark, inbox, target):
    source = add_creatures(inbox, [make_creature(1)])
    with crash_before_commit("filtered"):
        hourly_refresh(spark, source, target.uri, NINE)
    add_creatures(inbox, [make_creature(2)])
    assert rows_of(hourly_refresh(spark, source, target.uri, NINE), "id") == [
        (1,),
        (2,),
    ]


def test_runs_in_same_hour_are_isolated_by_generation(spark, inbox, target):
    source = add_creatures(inbox, [make_creature(1), make_creature(2, gen=2)])
    for generation in (1, 2, 1):
        assert rows_of(
            hourly_refresh(spark, source, target.uri, NINE, generation=generation), "id"
        ) == [(generation,)]


def test_monitoring_jobs_run_on_refresh_step_log(spark, inbox, target):
    source = add_creatures(inbox, [make_creature(1)])
    hourly_refresh(spark, source, target.uri, NINE)
    add_file(inbox, BASE, [make_creature(2)])
    with crash_before_commit("type_counts"):
        hourly_refresh(spark, source, target.uri, TEN)

    assert (
        publish_step_log(spark, target.uri, target.uri)
        .select("run_id")
        .distinct()
        .count()
        == 2
    )
    assert rows_of(row_count_jumps(spark, target.uri), "asset_name", "count_ratio") == [
        ("base", 2.0)
    ]
    assert rows_of(rebuild_after_failure(spark, target.uri), "wave", "has_failed") == [
        (1, True),
        (2, False),
    ]
    assert rows_of(ddl_from_schema(spark, target.uri), "variant_columns") == [
        (0,)
    ] * len(STEPS)


@pytest.mark.parametrize(
    ("moment", "hour"),
    [
        ("2025-10-26T02:30+02:00", "2025-10-26T00"),
        ("2025-10-26T02:30+01:00", "2025-10-26T01"),
        (f"{NINE}:59", NINE),
    ],
)
def test_repeated_dst_hour_maps_to_distinct_utc_hours(moment, hour):
    assert utc_hour(moment) == hour
