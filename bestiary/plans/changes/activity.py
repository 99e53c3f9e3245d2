"""Change feed activity reports: edit counts per column and arrival delays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestiary.functions.metrics import METRIC_INPUTS
from bestiary.functions.sql import sql_array
from bestiary.operators.keys import one_row_per_key
from bestiary.operators.latest import latest_per_key
from bestiary.operators.ordered import Scanner, lag_row, scan_groups
from bestiary.operators.shape import stack
from bestiary.plans.changes.history import STATE_COLUMNS, changes_to_states
from bestiary.schemas import CHANGES, CREATURES
from bestiary.sources.tables import read_table

# Exclusive upper bound of each band in seconds. A delay belongs to the first matching band.
DELAY_BANDS = {"early": 0, "minute": 60, "hour": 3_600, "day": 86_400, "week": 604_800}


def column_edit_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the edits that changed each column's value, to show which columns drive the refresh workload.

    Each edit is compared with the id's previous edit, or with its release row if it is the first. Exact duplicates
    in the release count as one row; an id with conflicting rows has no baseline. First edits of such ids and of new
    ids, deletes, and edits directly after a delete count toward no column. Columns never edited are omitted.
    """
    release_df = one_row_per_key(
        {"state": read_table(spark, source, CREATURES).where("id IS NOT NULL")}, "id"
    )
    states_df = stack(
        [
            changes_to_states(read_table(spark, source, CHANGES)),
            release_df.where("NOT state_varies"),
        ]
    )
    changed_columns_df = scan_groups(
        states_df.drop("state_varies"), ["id"], _find_changed_columns
    )
    name = F.expr(f"{sql_array(STATE_COLUMNS)}[place]")
    return (
        changed_columns_df.groupBy("place")
        .agg(F.count("*").alias("edits"), F.count_distinct("id").alias("creatures"))
        .select(
            name.alias("column_name"),
            "edits",
            "creatures",
            name.isin(*METRIC_INPUTS).alias("feeds_metrics"),
        )
    )


def change_delay_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the arrival delays of each day's changes, to help size the lookback window for refreshes.

    ``running_share`` is the cumulative share of the day's changes in that delay band or a shorter one.
    """
    band_index_sql = " + ".join(
        f"int(delay >= INTERVAL {bound} SECONDS)" for bound in DELAY_BANDS.values()
    )
    window = Window.partitionBy("change_day")
    return (
        read_table(spark, source, CHANGES)
        .selectExpr(
            "change_id",
            "date(changed_at) AS change_day",
            "received_at - changed_at AS delay",
        )
        .groupBy("change_day", F.expr(band_index_sql).alias("band"))
        .agg(F.count_distinct("change_id").alias("changes"))
        .select(
            "change_day",
            F.expr(f"{sql_array([*DELAY_BANDS, 'later'])}[band] AS arrived_within"),
            "changes",
            (
                F.sum("changes").over(window.orderBy("band"))
                / F.sum("changes").over(window)
            ).alias("running_share"),
        )
    )


def _find_changed_columns(states: DataFrame, scan: Scanner) -> DataFrame:
    """Return the id and column index (``place``) of every value that differs from the id's previous state."""
    deduplicated_df = latest_per_key(states, ["id", "changed_at"], ["change_id"])
    comparisons_sql = ", ".join(
        f"state.{name} <=> earlier.{name}" for name in STATE_COLUMNS
    )
    return (
        scan(deduplicated_df, ["id"], ["changed_at"], before=lag_row("state"))
        .selectExpr("id", "state", "before.state AS earlier")
        .where("state != earlier")
        .selectExpr("id", f"posexplode(array({comparisons_sql})) AS (place, unchanged)")
        .where("NOT unchanged")
    )
