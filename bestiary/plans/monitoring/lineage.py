"""Downstream lineage analysis over the asset dependency graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators.graph import Graph
from bestiary.operators.joins import lookup_join
from bestiary.operators.latest import latest_per_key
from bestiary.plans.monitoring.freshness import ASSET_LABELS
from bestiary.schemas import ASSET_DEPS, ASSET_RUNS, ASSETS, RUN_ORDER
from bestiary.sources.tables import read_table


def pii_tag_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Find assets that lack a PII tag but are downstream of a PII-tagged asset, at any depth.

    Each row includes the owner, the nearest tagged asset, and the number of ``hops`` from it. Lineage is traversed
    across namespaces and through undeclared assets.
    """
    assets = read_table(spark, source, ASSETS)
    pii_assets = assets.where(F.col("pii_tag").rlike(r"(?i)\Atrue\z")).selectExpr(
        "asset_id AS node"
    )
    downstream_assets = (
        _build_lineage_graph(spark, source)
        .nearest_seed(pii_assets)
        .rows.where("hops > 0")
    )
    return assets.select("asset_id", *ASSET_LABELS).join(
        downstream_assets.selectExpr(
            "node AS asset_id", "hops", "seed AS source_asset_id"
        ),
        "asset_id",
    )


def rebuild_after_failure(spark: SparkSession, source: str) -> DataFrame:
    """Return assets whose latest attempt failed, plus their downstream assets, in waves that can run in parallel.

    Waves are in topological order: wave 1 has no affected inputs, and each later wave depends only on earlier ones.
    An asset in or downstream of a dependency cycle has no wave.
    """
    attempts = read_table(spark, source, ASSET_RUNS).select(
        "asset_id", *RUN_ORDER, "status"
    )
    failed = latest_per_key(attempts, ["asset_id"], RUN_ORDER).where(
        "status != 'success'"
    )
    graph = _build_lineage_graph(spark, source)
    affected = graph.nearest_seed(failed.selectExpr("asset_id AS node"))
    return (
        graph.leaving(affected)
        .waves(affected.rows)
        .selectExpr("node AS asset_id", "hops = 0 AS has_failed", "wave")
    )


def stale_assets(spark: SparkSession, source: str) -> DataFrame:
    """Return assets that are stale because an upstream asset was rebuilt after their latest build started.

    These assets look healthy because their latest attempt succeeded; assets whose latest attempt failed are excluded.
    Each row includes the number of newer inputs, the newest input, and the lag behind it in seconds. An input's
    build time is the finish time of its latest successful attempt.
    """
    attempts = read_table(spark, source, ASSET_RUNS).select(
        "asset_id", "status", "started_at", *RUN_ORDER
    )
    latest_builds = latest_per_key(attempts, ["asset_id"], RUN_ORDER).where(
        "status = 'success'"
    )
    builds_by_upstream = attempts.where("status = 'success'").groupBy(
        F.col("asset_id").alias("upstream_id")
    )
    upstream_times = builds_by_upstream.agg(
        F.max("finished_at").alias("input_built_at")
    )
    deps = lookup_join(
        read_table(spark, source, ASSET_DEPS).distinct(),
        upstream_times,
        ["upstream_id"],
    )
    return (
        lookup_join(deps, latest_builds.select("asset_id", "started_at"), ["asset_id"])
        .where("upstream_id != asset_id AND input_built_at > started_at")
        .groupBy("asset_id", "started_at")
        .agg(
            F.count("*").alias("newer_inputs"),
            F.expr(
                "max(struct(input_built_at, upstream_id)).upstream_id AS newest_input_id"
            ),
            F.expr(
                "timestampdiff(SECOND, started_at, max(input_built_at)) AS seconds_behind"
            ),
        )
    )


def _build_lineage_graph(spark: SparkSession, source: str) -> Graph:
    deps = read_table(spark, source, ASSET_DEPS)
    return Graph.from_edges(
        deps.selectExpr("upstream_id AS source", "asset_id AS target")
    )
