"""Detect bad loads and missed refreshes from the refresh log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestiary.functions.times import to_epoch_hour, from_epoch_hour
from bestiary.operators.joins import lookup_join
from bestiary.operators.ordered import Scanner, lag_row, scan_groups
from bestiary.schemas import ASSET_RUNS, ASSETS, RUN_ORDER
from bestiary.sources.tables import read_table

ASSET_LABELS = ("namespace_name", "asset_name", "owner_team")


def row_count_jumps(
    spark: SparkSession, source: str, tolerated_percent: int = 25
) -> DataFrame:
    """Detect duplicate loads and data loss by comparing each build's row count with the asset's previous build.

    A build is reported as "rose", "fell" or "emptied" if its count changed by more than ``tolerated_percent``. The
    asset's name and owner are included where they are declared.
    """

    def detect_anomalies(builds: DataFrame, scan: Scanner) -> DataFrame:
        with_previous = scan(
            builds, ["asset_id"], RUN_ORDER, before=lag_row("row_count")
        )
        # Decimal literals keep the comparison exact even for the largest counts.
        return with_previous.withColumn(
            "previous_count", F.col("before.row_count")
        ).where(
            f"abs(row_count - previous_count) * 100BD > previous_count * {tolerated_percent:d}BD"
        )

    valid_builds = read_table(spark, source, ASSET_RUNS).where(
        "status = 'success' AND row_count >= 0"
    )
    anomalies = scan_groups(
        valid_builds.select("asset_id", *RUN_ORDER, "row_count"),
        ["asset_id"],
        detect_anomalies,
    )
    assets = read_table(spark, source, ASSETS).select("asset_id", *ASSET_LABELS)
    return lookup_join(anomalies, assets, ["asset_id"], "left").selectExpr(
        "event_id",
        "asset_id",
        *ASSET_LABELS,
        "finished_at",
        "previous_count",
        "row_count",
        "try_divide(row_count, previous_count) AS count_ratio",
        """CASE WHEN row_count = 0 THEN 'emptied' WHEN row_count < previous_count THEN 'fell'
            ELSE 'rose' END AS jump_kind""",
    )


def missed_refresh_gaps(
    spark: SparkSession, source: str, domain: str = "catalogue"
) -> DataFrame:
    """Return the ranges of consecutive hours in which an hourly asset had no successful build.

    Each asset in ``domain`` is expected to refresh in every UTC hour from its first attempt to its last. A gap with
    zero ``failed_attempts`` had no attempts at all. Attempts are pre-aggregated to one row per asset and hour, so
    the number of hours bounds the size of each window partition.
    """
    scheduled_assets = read_table(spark, source, ASSETS).where(
        F.col("domain_tag") == domain
    )
    hourly_attempts = (
        read_table(spark, source, ASSET_RUNS)
        .groupBy("asset_id", to_epoch_hour("started_at").alias("hour"))
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(F.col("status") == "success").alias("rebuilt"),
        )
        .join(scheduled_assets, "asset_id", "semi")
    )
    # Gaps and islands: each successful hour starts a new interval, and the rest of that interval is a gap.
    asset_window = Window.partitionBy("asset_id").orderBy("hour")
    intervals = (
        hourly_attempts.withColumn("stretch", F.count_if("rebuilt").over(asset_window))
        .withColumn(
            "next_hour",
            F.coalesce(F.lead("hour").over(asset_window), F.col("hour") + 1),
        )
        .groupBy("asset_id", "stretch")
        .agg(
            F.expr("min(hour + int(rebuilt)) AS first_hour"),
            F.max("next_hour").alias("end_hour"),
            F.expr("sum(if(rebuilt, 0, attempts)) AS failed_attempts"),
        )
    )
    return intervals.where("end_hour > first_hour").select(
        "asset_id",
        from_epoch_hour(F.col("first_hour")).alias("gap_start"),
        from_epoch_hour(F.col("end_hour")).alias("gap_end"),
        F.expr("end_hour - first_hour AS missed_hours"),
        "failed_attempts",
    )
