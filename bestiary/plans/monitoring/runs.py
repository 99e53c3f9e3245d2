"""Run-level summaries of the refresh log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.schemas import ASSET_RUNS, RUN_ORDER
from bestiary.sources.tables import read_table


def refresh_run_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each refresh run: built and failed asset counts, retries, duration and first error.

    An asset counts as built if any of its attempts in the run succeeded. The ``outcome`` is "failed" if any asset
    was not built, "recovered" if all were built despite failed attempts, and "clean" otherwise.
    """
    succeeded = F.col("status") == "success"
    failure = F.struct(
        *RUN_ORDER,
        "asset_id",
        F.substring_index("error_text", "\n", 1).alias("headline")
    )
    asset_summaries = (
        read_table(spark, source, ASSET_RUNS)
        .groupBy("run_id", "asset_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("finished_at").alias("finished_at"),
            F.bool_or(succeeded).alias("built"),
            (F.count("*") - 1).alias("retries"),
            F.min(F.when(~succeeded, failure)).alias("failure"),
        )
    )
    return asset_summaries.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.expr("timestampdiff(SECOND, min(started_at), max(finished_at)) AS seconds"),
        F.count_if("built").alias("assets_built"),
        F.count_if(~F.col("built")).alias("assets_failed"),
        F.sum("retries").alias("retries"),
        F.expr(
            "if(every(built), if(count(failure) = 0, 'clean', 'recovered'), 'failed') AS outcome"
        ),
        F.min("failure")["asset_id"].alias("first_failed_asset_id"),
        F.min("failure")["headline"].alias("first_error"),
    )
