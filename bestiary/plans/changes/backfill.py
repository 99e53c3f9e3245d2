"""Single-pass backfill of the type counts that past daily refreshes would have published."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestiary.functions.sql import sql_array
from bestiary.functions.times import to_local_date
from bestiary.operators.joins import lookup_join
from bestiary.operators.materialize import materialize_with_size
from bestiary.operators.shape import stack
from bestiary.paths import output_folder
from bestiary.plans.profile.build import in_generation
from bestiary.schemas import CHANGE_ORDER, CHANGES, CREATURES
from bestiary.session import run_concurrently
from bestiary.sinks.partitions import replace_partitions
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_table

DAILY_COUNTS_TABLE = "daily_type_counts"


def type_count_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    days: Sequence[date] | None = None,
    generation: int = 1,
    time_zone: str = "Europe/Amsterdam",
) -> DataFrame:
    """Write a generation's end-of-day type counts for each day on which changes arrived, partitioned by day.

    Each day reflects only the changes received by then. If ``days`` is given, only those partitions are overwritten.
    No daily snapshot is rebuilt: a row contributes +1 to its type when it takes effect and -1 when superseded.
    """
    changes_df = read_table(spark, source, CHANGES).withColumn(
        "day", to_local_date("received_at", time_zone)
    )
    # Safe to collect: there is one value per calendar day, regardless of the number of changes.
    arrival_days, validity_periods = run_concurrently(
        spark,
        lambda: sorted(
            row.day for row in changes_df.select("day").distinct().collect()
        ),
        lambda: materialize_with_size(
            _build_validity_periods(changes_df.where("id IS NOT NULL"), generation)
        ),
    )
    refresh_days = [day for day in arrival_days if days is None or day in days]

    first_changes = validity_periods.select(
        "id", F.col("day").alias("until"), "is_first"
    ).where("is_first")
    release_df = read_table(spark, source, CREATURES).where(in_generation(generation))
    release_df = release_df.select(
        "id", "type_1", F.lit(min(arrival_days, default=date.max)).alias("day")
    )
    periods_df = stack(
        [
            lookup_join(release_df, first_changes, ["id"], "left"),
            validity_periods.rows.where("counts"),
        ]
    )

    counts_df = _daily_counts(periods_df, refresh_days).hint("rebalance", "refresh_day")
    table = VersionedTable(output_folder(spark, target) / DAILY_COUNTS_TABLE)
    return replace_partitions(table, counts_df, "refresh_day", days)


def _build_validity_periods(changes_df: DataFrame, generation: int) -> DataFrame:
    """Return the changes that were their id's latest at the end of some day, valid from ``day`` to ``until``.

    The windows run over one row per id and day, so hot ids don't cause skew.
    """
    change = F.struct(
        *CHANGE_ORDER,
        "type_1",
        (~F.col("is_delete") & in_generation(generation)).alias("counts"),
    )
    window = Window.partitionBy("id").orderBy("day")
    return (
        changes_df.groupBy("id", "day")
        .agg(F.max(change).alias("change"))
        .withColumn(
            "best_before",
            F.max("change").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .where("best_before IS NULL OR change > best_before")
        .select(
            "id",
            "day",
            F.lead("day").over(window).alias("until"),
            F.isnull("best_before").alias("is_first"),
            "change.type_1",
            "change.counts",
        )
    )


def _daily_counts(periods_df: DataFrame, refresh_days: Sequence[date]) -> DataFrame:
    """Count the (type_1, day, until) validity periods covering each refresh day, by type."""
    window = Window.partitionBy("type_1").orderBy("day")
    days_sql = sql_array(refresh_days, "date")
    return (
        periods_df.selectExpr("type_1", "stack(2, day, 1L, until, -1L) AS (day, step)")
        .where("day IS NOT NULL")
        .groupBy("type_1", "day")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "type_count": F.sum("step").over(window),
                "until": F.lead("day").over(window),
            }
        )
        .where("type_count > 0")
        .selectExpr(
            f"explode(filter({days_sql}, due -> due >= day AND (until IS NULL OR due < until))) AS refresh_day",
            "type_1",
            "type_count",
        )
    )
