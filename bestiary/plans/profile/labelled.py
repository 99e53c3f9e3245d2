"""Publish all profile tables to one namespace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators.shape import stack
from bestiary.paths import output_folder
from bestiary.plans.changes.incremental import (
    LIVE_PROFILE_TABLE,
    incremental_profile_refresh,
)
from bestiary.plans.profile.build import read_joined_sources
from bestiary.plans.profile.publish import (
    GENERATIONS_TABLE,
    PROFILE_LABELS,
    PROFILE_TABLE,
    RANKING_TABLE,
    publish_all_generations,
    publish_frame_profile,
    publish_sorted_by_id,
)
from bestiary.plans.profile.validated import VALIDATED_TABLE, publish_validated_profile
from bestiary.session import run_concurrently
from bestiary.sinks.catalog import Labels, Namespace

_JOINED_LABELS = Labels("The three sources joined on id, for all generations.")


def publish_labelled_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    namespace: str | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Publish all six profile tables, or a subset, to the catalog with their labels, and return a summary of each.

    The tables are "joined", "profile", "profile_by_generation", "bmi_ranking", "validated_profile" and "live_profile".
    All summary values are read back from the catalog by table name.
    """
    catalog = Namespace(output_folder(spark, target), namespace)
    destination = {"target": catalog.folder.uri, "namespace": catalog.name}

    def publish_profile() -> None:
        publish_frame_profile(spark, source, **destination)
        catalog.publish_view(
            "profile", f"TABLE {catalog.qualified(PROFILE_TABLE)}", PROFILE_LABELS
        )

    publishers = {
        "joined": lambda: catalog.publish_table(
            "joined", read_joined_sources(spark, source), _JOINED_LABELS
        ),
        "profile": publish_profile,
        GENERATIONS_TABLE: lambda: publish_all_generations(
            spark, source, **destination
        ),
        RANKING_TABLE: lambda: publish_sorted_by_id(spark, source, **destination),
        VALIDATED_TABLE: lambda: publish_validated_profile(
            spark, source, **destination
        ),
        LIVE_PROFILE_TABLE: lambda: incremental_profile_refresh(
            spark, source, **destination
        ),
    }
    run_concurrently(spark, *(publishers[name] for name in tables or publishers))
    return stack(_describe_table(catalog, name) for name in tables or publishers)


def _describe_table(catalog: Namespace, table_name: str) -> DataFrame:
    df = catalog.read(table_name)
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count("bmi" if "bmi" in df.columns else F.lit(None)).alias("bmi_rows"),
        *catalog.label_columns(table_name),
    )
