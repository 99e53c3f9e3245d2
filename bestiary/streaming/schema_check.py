"""Streaming schema change detection over build events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators.materialize import materialize_with_size
from bestiary.plans.monitoring.schemas import (
    CHANGE_KINDS,
    get_successful_builds,
    compare_last_builds,
)
from bestiary.schemas import ASSET_RUNS, RUN_ORDER
from bestiary.sinks.upsert import StateTable
from bestiary.streaming.runner import StreamJob, is_batch_pending

LIVE_VERDICTS_TABLE = "live_schema_verdicts"


def stream_schema_check(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compare the schemas of each asset's two latest builds and upsert the result. Events may arrive out of order.

    Both builds are stored with the result, and they are the only state needed to process later events.
    """
    job = StreamJob(LIVE_VERDICTS_TABLE, spark, source, target, every)
    verdicts_table = StateTable(
        job.folder / LIVE_VERDICTS_TABLE, "asset_id", ["batch_id"]
    )

    def process_batch(builds_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(verdicts_table, batch_id):
            return
        if verdicts_table.exists():
            existing_df = verdicts_table.rows_of(
                materialize_with_size(builds_df.select("asset_id").distinct())
            )
            builds_df = builds_df.unionByName(
                existing_df.select("asset_id", F.inline("last_builds"))
            )
        verdicts_table.upsert(
            compare_last_builds(builds_df).selectExpr("*", f"{batch_id}L AS batch_id"),
            batch=batch_id,
        )

    job.run(
        get_successful_builds(
            job.open(ASSET_RUNS, ["asset_id", "status", *RUN_ORDER, "column_schema"])
        ),
        process_batch,
    )
    return verdicts_table.read().select(
        "asset_id", "event_id", "previous_event_id", *CHANGE_KINDS, "passed"
    )
