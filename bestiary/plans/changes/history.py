"""Creature version history (SCD Type 2), preserving the versions that a full refresh would overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import base_stats
from bestiary.functions.sql import sql_identifiers
from bestiary.operators.latest import latest_per_key
from bestiary.operators.ordered import (
    Scanner,
    lead_row,
    lag_row,
    scan_groups,
    sum_before,
)
from bestiary.paths import output_folder
from bestiary.schemas import CHANGE_ORDER, CHANGES, CREATURES
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_table

HISTORY_TABLE = "creature_history"
STATE_COLUMNS = [name for name in CREATURES.columns if name != "id"]


def creature_version_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every version of each creature with all its columns and its validity period.

    A change identical to the previous state creates no new version. A delete closes the current version,
    and a version that is still current has a null ``valid_to``.
    """
    versions_df = scan_groups(
        changes_to_states(read_table(spark, source, CHANGES)),
        ["id"],
        _build_version_history,
    )
    history_df = VersionedTable(output_folder(spark, target) / HISTORY_TABLE).replace(
        versions_df
    )
    version_columns = history_df.drop(*STATE_COLUMNS).columns
    return history_df.select(
        *version_columns,
        "name",
        "type_1",
        "weight_kilograms",
        base_stats().alias("base_stats"),
    )


def changes_to_states(changes_df: DataFrame) -> DataFrame:
    """Drop changes with a null id and pack the values into a ``state`` struct, which is null for deletes."""
    state_sql = (
        f"if(is_delete, NULL, struct({sql_identifiers(STATE_COLUMNS)})) AS state"
    )
    return changes_df.where("id IS NOT NULL").selectExpr("id", *CHANGE_ORDER, state_sql)


def _build_version_history(states: DataFrame, scan: Scanner) -> DataFrame:
    deduplicated_df = latest_per_key(states, ["id", "changed_at"], ["change_id"])
    lagged_df = scan(deduplicated_df, ["id"], ["changed_at"], before=lag_row("state"))
    transitions_df = lagged_df.where("NOT state <=> before.state").drop("before")
    is_version = F.col("state").isNotNull()
    periods_df = scan(
        transitions_df,
        ["id"],
        ["changed_at"],
        after=lead_row("changed_at"),
        earlier=sum_before(is_version.cast("int")),
    )
    return periods_df.where(is_version).selectExpr(
        "id",
        "earlier + 1 AS version_no",
        "change_id",
        "changed_at AS valid_from",
        "after.changed_at AS valid_to",
        "state.*",
    )
