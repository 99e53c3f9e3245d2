"""Reconciliation reports that explain differences between two builds of the profile."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import MEASURES, base_stats, egg_hatch_time
from bestiary.operators.joins import join_on_key, lookup_join, with_group_size
from bestiary.operators.materialize import materialize, materialize_with_size
from bestiary.operators.ranking import with_ordinal_rank, with_shared_rank
from bestiary.plans.profile.build import (
    FRAME_RULES,
    SQL_RULES,
    in_generation,
    join_sources,
)
from bestiary.sources.tables import read_refresh_sources


def profile_parity_report(
    spark: SparkSession, source: str, generation: int = 1
) -> DataFrame:
    """Compare each creature's BMI and rank between the main and SQL refreshes, to help reconcile their tables.

    ``rank_gap`` is the main refresh's rank minus the SQL refresh's. ``row_case`` names the edge case they handle
    differently: "null_input", "zero_height" or "tie". A "plain" row's rank is only offset by other rows.
    """
    joined = materialize(
        join_sources(
            read_refresh_sources(spark, source), in_generation(generation), MEASURES
        )
    )
    ranked = with_shared_rank(joined, SQL_RULES.ranked_value(), MEASURES, "sql_rank")
    ranked = with_ordinal_rank(
        ranked, FRAME_RULES.ranked_value(), ["id", "sql_rank"], "frame_rank"
    )
    return with_group_size(ranked, ["sql_rank"], "rows_at_rank").select(
        "id",
        FRAME_RULES.bmi().alias("frame_bmi"),
        SQL_RULES.bmi().alias("sql_bmi"),
        "frame_rank",
        "sql_rank",
        F.expr("frame_rank - sql_rank AS rank_gap"),
        F.expr(
            """CASE WHEN weight_kilograms IS NULL OR height_meters IS NULL THEN 'null_input'
            WHEN height_meters = 0 THEN 'zero_height'
            WHEN rows_at_rank > 1 THEN 'tie'
            ELSE 'plain' END AS row_case"""
        ),
    )


def rejoin_metrics_by_id(
    spark: SparkSession, source: str, generation: int = 1
) -> DataFrame:
    """Return each value combination, with its row count, produced by joining separate metric tables on id alone.

    An id with k rows fans out to k^4 rows. These are counted by multiplying per-column counts and are never
    materialized. Unique ids skip the joins. A count that overflows 64 bits is null.
    """
    base, battle, repro = read_refresh_sources(spark, source)
    pruned_sources = [
        base.where(in_generation(generation)).select("id", "name", *MEASURES),
        battle.select("id", base_stats().alias("base_stats")),
        repro.select("id", egg_hatch_time().alias("egg_hatch_time")),
    ]
    ranked = with_shared_rank(
        materialize(join_sources(pruned_sources)),
        SQL_RULES.ranked_value(),
        MEASURES,
        "bmi_rank",
    )
    value_cols = ["name", "bmi_rank", "egg_hatch_time", "base_stats"]
    profile = materialize(ranked.select("id", *value_cols))

    duplicate_ids = materialize_with_size(
        profile.groupBy("id").count().where("count > 1").select("id")
    )
    unique_df = lookup_join(profile, duplicate_ids, ["id"], "anti").selectExpr(
        "*", "1L AS copies"
    )
    duplicates_df = materialize(lookup_join(profile, duplicate_ids, ["id"], "semi"))
    value_counts = [
        duplicates_df.groupBy("id", name).agg(F.count("*").alias(f"{name}_rows"))
        for name in value_cols
    ]
    fanout_count = reduce(F.try_multiply, (f"{name}_rows" for name in value_cols))
    return unique_df.unionByName(
        join_on_key(value_counts).select(
            "id", *value_cols, fanout_count.alias("copies")
        )
    )
