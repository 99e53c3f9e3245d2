import threading
from types import SimpleNamespace

import pytest

from bestiary.paths import output_folder, shared_folder, staging_folder
from bestiary.session import (
    PARTITIONS_SETTING,
    get_broadcast_threshold,
    run_concurrently,
    session_settings,
    get_shuffle_partitions,
)

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("64", 64), ("64b", 64), ("3MB", 3 << 20), ("1g", 1 << 30)],
)
def test_broadcast_threshold_parses_size_units(spark, setting, limit):
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: setting}):
        assert get_broadcast_threshold(spark) == limit


def test_settings_are_restored_after_failure(spark):
    original_threshold = get_broadcast_threshold(spark)
    overrides = {BROADCAST_THRESHOLD_SETTING: "1", "spark.sql.shuffle.partitions": "3"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        1 / 0
    assert (
        get_broadcast_threshold(spark),
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == (original_threshold, "8")


def test_shuffle_partitions_default_to_core_count_in_local_mode(spark):
    session = spark.newSession()
    session.conf.set(PARTITIONS_SETTING, "200")
    assert get_shuffle_partitions(session) == 200
    session.conf.unset(PARTITIONS_SETTING)
    assert get_shuffle_partitions(session) == spark.sparkContext.defaultParallelism


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def count_rows(row_count):
        barrier.wait()
        return spark.range(row_count).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(3)) == [
        5,
        3,
    ]


def test_action_error_is_raised_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(4).count())
        )
    assert completed == [4]


def test_output_folder_defaults_to_unique_path_in_shared_folder(spark):
    first_dir = output_folder(spark, None)
    second_dir = output_folder(spark, None)
    assert first_dir.uri != second_dir.uri
    assert first_dir.uri.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_staging_folder_is_deleted_on_success_and_retained_on_failure(spark):
    with staging_folder(spark) as success_dir:
        (success_dir / "note").create_text("done")
    with pytest.raises(ZeroDivisionError), staging_folder(spark) as failure_dir:
        (failure_dir / "note").create_text("évidence")
        1 / 0
    assert not success_dir.exists()
    assert (failure_dir / "note").read_text() == "évidence"


def test_create_text_does_not_overwrite_existing_file(target):
    (target / "note").create_text("first")
    with pytest.raises(FileExistsError):
        (target / "note").create_text("second")
    assert (target / "note").read_text() == "first"
