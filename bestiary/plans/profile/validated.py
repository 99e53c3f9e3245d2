"""Build a validated profile with exactly one row per creature, and quarantine invalid source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import has_positive_measures
from bestiary.functions.sql import sql_identifiers
from bestiary.operators.joins import lookup_join, bloom_prefilter
from bestiary.operators.keys import one_row_per_key
from bestiary.operators.materialize import materialize, materialize_with_size
from bestiary.operators.shape import stack
from bestiary.paths import output_folder
from bestiary.plans.profile.build import ProfileRules, build_profile
from bestiary.schemas import REFRESH_SOURCES
from bestiary.session import run_concurrently
from bestiary.sinks.catalog import Labels, Namespace
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_table

VALIDATED_TABLE = "validated_profile"
QUARANTINE_TABLE = "quarantined_rows"
VALIDATED_RULES = ProfileRules(ties="ordinal", repeated_ids="error")


def publish_validated_profile(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    generation: int = 1,
    namespace: str | None = None,
) -> DataFrame:
    """Publish creatures with complete, consistent source data and a valid BMI; return each id's validation result.

    Exact duplicates are deduplicated. Source rows with a null id or a "conflict", "incomplete" or "bad_measure"
    verdict are written to the quarantine table with that reason.
    """
    output_dir = output_folder(spark, target)
    source_dfs = {
        table.name: read_table(spark, source, table, keep_extra=True)
        for table in REFRESH_SOURCES
    }
    validation_df = materialize(_validate_ids(source_dfs, generation))

    def publish_valid_rows() -> DataFrame:
        profile_df = build_profile(
            validation_df.where("verdict = 'published'").select("id", "creature.*"),
            VALIDATED_RULES,
        )
        labels = Labels(
            "The profile of the creatures whose sources are complete and agree.",
            pii=True,
        )
        return Namespace(output_dir, namespace).publish_table(
            VALIDATED_TABLE, profile_df, labels
        )

    def quarantine_invalid_rows() -> None:
        invalid_df = validation_df.where(
            "verdict NOT IN ('published', 'other_generation')"
        )
        invalid_ids = materialize_with_size(
            invalid_df.selectExpr("id", "verdict AS reason")
        )
        combined_df = stack(
            df.select(F.lit(name).alias("source_table"), "*")
            for name, df in source_dfs.items()
        )
        candidates_df = bloom_prefilter(combined_df, invalid_ids, ["id"])
        VersionedTable(output_dir / QUARANTINE_TABLE).replace(
            lookup_join(candidates_df, invalid_ids, ["id"])
        )

    published_df, _ = run_concurrently(
        spark, publish_valid_rows, quarantine_invalid_rows
    )
    excluded_df = validation_df.where("verdict NOT IN ('published', 'null_id')").select(
        "id", "verdict"
    )
    return stack(
        [
            published_df.selectExpr(
                "id", "'published' AS verdict", *VALIDATED_RULES.metrics
            ),
            excluded_df,
        ]
    )


def _validate_ids(source_dfs: dict[str, DataFrame], generation: int) -> DataFrame:
    """Return (id, verdict, creature) per id. ``creature`` holds the source columns for published ids only."""
    merged_df = one_row_per_key(source_dfs, "id").selectExpr(
        "id",
        f"{' OR '.join(f'{name}_varies' for name in source_dfs)} AS conflicting",
        f"{' OR '.join(f'{name} IS NULL' for name in source_dfs)} AS incomplete",
        *(f"{name}.*" for name in source_dfs),
    )
    verdict = (
        F.when(F.isnull("id"), "null_id")
        .when(F.col("conflicting"), "conflict")
        .when(F.col("incomplete"), "incomplete")
        .when(~F.col("gen").eqNullSafe(generation), "other_generation")
        .when(has_positive_measures(), "published")
        .otherwise("bad_measure")
    )
    columns = sql_identifiers(merged_df.drop("id", "conflicting", "incomplete").columns)
    return merged_df.withColumn("verdict", verdict).selectExpr(
        "id",
        "verdict",
        f"if(verdict = 'published', struct({columns}), NULL) AS creature",
    )
