from datetime import date

import pytest

from bestiary import cli
from bestiary.jobs import JOBS
from tests.builders import add_creatures, make_creature, make_sized_creature
from tests.comparison import rows_of


def parse_args(line):
    return cli.build_parser().parse_args(line.split())


def test_prints_result_when_not_saved(spark, inbox, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "type_group_size",
            "--source",
            add_creatures(inbox, [make_creature(1, type_1="Ghost")]),
        ]
    )
    assert "Ghost" in capsys.readouterr().out


def test_expect_empty_fails_when_check_has_findings(spark, inbox, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    argv = [
        "unit_consistency_check",
        "--source",
        add_creatures(inbox, [make_creature(1)]),
        "--expect-empty",
    ]
    cli.main(argv)
    add_creatures(inbox, [make_sized_creature(2, "22.0")])
    with pytest.raises(SystemExit, match="has findings"):
        cli.main(argv)


def test_options_use_job_parameter_types_and_defaults():
    backfill_args = parse_args(
        "type_count_backfill --source in --days 2025-10-26 2025-10-27"
    )
    assert backfill_args.days == [date(2025, 10, 26), date(2025, 10, 27)]
    assert (backfill_args.generation, backfill_args.target) == (1, None)
    assert parse_args(
        "publish_all_generations --source in --generations 2 3"
    ).generations == [2, 3]
    assert parse_args("legendary_classifier --source in --retrain").retrain
    assert (
        parse_args("refresh_in_warehouse --source jdbc:somewhere").source
        == "jdbc:somewhere"
    )


@pytest.mark.parametrize(
    "line",
    ["", "no_such_job", "hourly_refresh --source in", "stat_skyline --source in --x 1"],
)
def test_invalid_arguments_exit_before_spark_starts(line):
    with pytest.raises(SystemExit, match="2"):
        parse_args(line)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        parse_args("--help")
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
