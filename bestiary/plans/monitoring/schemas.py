"""Schema drift detection, schema history and DDL generation from the refresh log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestiary.functions.column_lists import (
    FALLBACK_TYPE,
    diff_schemas,
    column_set,
    create_table_statement,
    filter_named_entries,
    warehouse_type,
)
from bestiary.operators.latest import latest_n_per_key, latest_per_key
from bestiary.operators.ordered import (
    Scanner,
    lead_row,
    group_max,
    group_sum,
    lag_row,
    scan_groups,
    sum_before,
)
from bestiary.paths import output_folder
from bestiary.schemas import ASSET_RUNS, ASSETS, RUN_ORDER
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_table

VERDICTS_TABLE = "schema_verdicts"
CHANGE_KINDS = ("added", "removed", "retyped")


def schema_change_check(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report the columns "added", "removed" or "retyped" between each asset's two latest builds.

    Names are matched exactly and column order is ignored. A "pass" or "warn" verdict is persisted for every asset
    that has ever been built; a warning never fails the job.
    """
    verdicts = compare_last_builds(
        get_successful_builds(read_table(spark, source, ASSET_RUNS))
    )
    verdicts = verdicts.selectExpr(
        "* EXCEPT (last_builds, passed)", "if(passed, 'pass', 'warn') AS verdict"
    )
    stored_verdicts = VersionedTable(
        output_folder(spark, target) / VERDICTS_TABLE
    ).replace(verdicts)
    return stored_verdicts.select("asset_id", F.inline("changes"), "event_id")


def schema_drift_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each asset's schema versions, where a version is a sequence of consecutive builds with the same schema.

    Schemas are compared as sets of (name, type) pairs, and reverting to an earlier schema starts a new version. Each
    version has its time range, its build count, and the number of pairs added and removed since the previous one.
    """
    return scan_groups(
        get_successful_builds(read_table(spark, source, ASSET_RUNS)),
        ["asset_id"],
        _build_schema_versions,
    )


def ddl_from_schema(spark: SparkSession, source: str) -> DataFrame:
    """Generate a warehouse CREATE TABLE statement from each declared asset's latest recorded schema.

    Decimals keep their precision and scale. Types with no warehouse equivalent fall back to VARIANT, and
    ``variant_columns`` counts them so that the fallback isn't silent.
    """
    builds = get_successful_builds(read_table(spark, source, ASSET_RUNS))
    valid_builds = builds.where(
        "exists(column_schema, entry -> entry.column_name IS NOT NULL)"
    )
    names = F.col("entries.column_name")
    types = F.col("types")
    return (
        latest_per_key(valid_builds, ["asset_id"], RUN_ORDER)
        .join(read_table(spark, source, ASSETS), "asset_id")
        .withColumn("entries", filter_named_entries("column_schema"))
        .withColumn("types", F.transform("entries.dtype", warehouse_type))
        .select(
            "asset_id",
            create_table_statement(F.col("asset_name"), names, types).alias(
                "statement"
            ),
            F.size(F.filter(types, lambda dtype: dtype == FALLBACK_TYPE))
            .cast("bigint")
            .alias("variant_columns"),
        )
    )


def get_successful_builds(runs: DataFrame) -> DataFrame:
    """Return the successful attempts that recorded a schema."""
    builds = runs.where("status = 'success' AND column_schema IS NOT NULL")
    return builds.select("asset_id", *RUN_ORDER, "column_schema")


def compare_last_builds(builds: DataFrame) -> DataFrame:
    """Return each asset's two ``last_builds`` (newest first), their schema ``changes``, and change counts by kind."""
    recency_window = Window.partitionBy("asset_id").orderBy(*map(F.desc, RUN_ORDER))
    build_struct = F.struct(*RUN_ORDER, "column_schema")
    counts = [
        f"bigint(size(filter(changes, each -> each.change_kind = '{kind}'))) AS {kind}"
        for kind in CHANGE_KINDS
    ]
    return (
        latest_n_per_key(builds, ["asset_id"], RUN_ORDER, 2)
        .withColumns(
            {"newer": build_struct, "older": F.lead(build_struct).over(recency_window)}
        )
        .where("recency = 1")
        .withColumn("changes", diff_schemas("older.column_schema", "column_schema"))
        .selectExpr(
            "asset_id",
            "event_id",
            "older.event_id AS previous_event_id",
            "array_compact(array(newer, older)) AS last_builds",
            "changes",
            *counts,
            "size(changes) = 0 AS passed",
        )
    )


def _build_schema_versions(builds: DataFrame, scan: Scanner) -> DataFrame:
    """Keep the first build of each schema version, deriving its end from the next version or the asset's totals."""
    sequenced_builds = scan(
        builds,
        ["asset_id"],
        RUN_ORDER,
        before=lag_row("column_schema", "finished_at"),
        earlier_builds=sum_before(F.lit(1)),
        all_builds=group_sum(F.lit(1)),
        last_finished_at=group_max("finished_at"),
    )
    # Most builds have the same column list as the previous one, so filter those out before converting to sets.
    version_starts = (
        sequenced_builds.where("NOT column_schema <=> before.column_schema")
        .withColumns(
            {
                "pairs": column_set("column_schema"),
                "pairs_before": column_set("before.column_schema"),
            }
        )
        .where("NOT pairs <=> pairs_before")
        .selectExpr(
            "* EXCEPT (column_schema, before, pairs, pairs_before)",
            "before.finished_at AS finished_before",
            "bigint(size(pairs)) AS column_count",
            "bigint(array_size(array_except(pairs, pairs_before))) AS pairs_added",
            "bigint(array_size(array_except(pairs_before, pairs))) AS pairs_removed",
        )
    )
    versions = scan(
        version_starts,
        ["asset_id"],
        RUN_ORDER,
        after=lead_row("earlier_builds", "finished_before"),
        earlier_versions=sum_before(F.lit(1)),
    )
    return versions.selectExpr(
        "asset_id",
        "earlier_versions + 1 AS version_no",
        "finished_at AS first_seen",
        "coalesce(after.finished_before, last_finished_at) AS last_seen",
        "coalesce(after.earlier_builds, all_builds) - earlier_builds AS builds",
        "column_count",
        "pairs_added",
        "pairs_removed",
    )
