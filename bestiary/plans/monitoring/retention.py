"""Retention policy for the outputs of past refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.times import EPOCH_SQL
from bestiary.operators.graph import Graph
from bestiary.operators.joins import join_on_key, lookup_join
from bestiary.operators.latest import latest_per_key
from bestiary.operators.materialize import materialize
from bestiary.operators.ordered import Scanner, max_before, scan_groups
from bestiary.operators.shape import stack
from bestiary.schemas import ASSET_DEPS, ASSET_RUNS, RUN_ORDER
from bestiary.session import run_concurrently
from bestiary.sources.tables import read_table

_FINISHED_MICROS = f"timestampdiff(MICROSECOND, {EPOCH_SQL}, finished_at)"
_HOUR_MICROS = 3_600_000_000


def expired_builds(
    spark: SparkSession, source: str, hours_to_keep: int = 24
) -> DataFrame:
    """Classify each successful build by whether its stored output can be deleted. This does not delete anything.

    An asset's latest build is "current", and one within the last ``hours_to_keep`` of the log is "recent". Their
    direct and transitive dependencies are "needed", and the rest are "expired". A build depends on the latest
    build of each upstream asset that had finished when it started.
    """
    runs = read_table(spark, source, ASSET_RUNS)
    builds = runs.where("status = 'success'").select(
        "event_id", "asset_id", "run_id", "started_at", "finished_at"
    )
    deps = (
        read_table(spark, source, ASSET_DEPS)
        .where("asset_id != upstream_id")
        .distinct()
    )

    def tag_retained() -> DataFrame:
        cutoff_micros = (
            runs.agg(F.max(F.expr(_FINISHED_MICROS))).first()[0] or 0
        ) - hours_to_keep * _HOUR_MICROS
        latest_builds = latest_per_key(
            builds.select("asset_id", *RUN_ORDER), ["asset_id"], RUN_ORDER
        )
        tagged = builds.join(
            latest_builds.selectExpr("event_id", "'current' AS verdict"),
            "event_id",
            "left",
        )
        recent_verdict = F.when(F.expr(_FINISHED_MICROS) > cutoff_micros, "recent")
        return materialize(
            tagged.withColumn("verdict", F.coalesce("verdict", recent_verdict))
        )

    tagged, graph = run_concurrently(
        spark,
        tag_retained,
        lambda: Graph.from_edges(_get_build_dependencies(builds, deps)),
    )
    needed = graph.nearest_seed(
        tagged.where("verdict IS NOT NULL").selectExpr("event_id AS node")
    )
    return lookup_join(
        tagged,
        needed.select(F.col("node").alias("event_id"), "hops"),
        ["event_id"],
        "left",
    ).selectExpr(
        "event_id",
        "asset_id",
        "run_id",
        "finished_at",
        "coalesce(verdict, nvl2(hops, 'needed', 'expired')) AS verdict",
    )


def _get_build_dependencies(builds: DataFrame, deps: DataFrame) -> DataFrame:
    """Return edges from each build to its upstream builds, using an as-of join per upstream asset."""
    upstream_reads = join_on_key(
        [builds.select("asset_id", "event_id", "started_at"), deps], "asset_id"
    )
    event_dfs = [
        upstream_reads.selectExpr(
            "upstream_id AS asset_id", "started_at AS moment", "event_id"
        ),
        builds.selectExpr(
            "asset_id",
            "finished_at AS moment",
            "event_id",
            "struct(finished_at, event_id) AS build",
        ),
    ]

    def add_last_build(events: DataFrame, scan: Scanner) -> DataFrame:
        return scan(
            events,
            ["asset_id"],
            ["moment", F.isnull("build"), "event_id"],
            latest=max_before("build"),
        )

    matched = scan_groups(stack(event_dfs), ["asset_id"], add_last_build).where(
        "build IS NULL AND latest IS NOT NULL"
    )
    return matched.selectExpr("event_id AS source", "latest.event_id AS target")
