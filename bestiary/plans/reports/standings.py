"""Rank, percentile and outlier reports. Each ranks the distinct values and joins the result back to the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestiary.functions.metrics import (
    MEASURES,
    bmi,
    exact_bmi,
    has_positive_measures,
    stat_sum,
)
from bestiary.operators.joins import lookup_join
from bestiary.operators.latest import latest_n_per_key
from bestiary.operators.materialize import materialize
from bestiary.operators.ordered import group_sum, scan_aggregated, sum_before
from bestiary.operators.ranking import with_shared_rank
from bestiary.operators.shape import stack
from bestiary.plans.profile.build import in_generation
from bestiary.schemas import BASE, BATTLE, CREATURES
from bestiary.sources.tables import read_table


def top_bmi_per_type(spark: SparkSession, source: str, places: int = 10) -> DataFrame:
    """Return the top ``places`` ids by BMI for each generation and primary type, including ties.

    An id is counted once per group, with its highest BMI, and only if its height and weight are positive.
    ``group_size`` is the number of eligible ids in the group.
    """
    group_cols = ["gen", "type_1"]
    max_bmi_df = get_highest_bmi(
        read_table(spark, source, BASE).where("gen IS NOT NULL"), ["gen"]
    )
    types_df = (
        read_table(spark, source, BATTLE).select("id", "type_1").dropna().distinct()
    )
    candidates = materialize(max_bmi_df.join(types_df, "id"))

    # Every top-ranked id has one of its group's highest distinct values, regardless of ties.
    bmi_counts = candidates.groupBy(*group_cols, "exact_bmi").agg(
        F.count("*").alias("ids")
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("exact_bmi"))
    top_ranks = (
        latest_n_per_key(bmi_counts, group_cols, ["exact_bmi"], places)
        .withColumn("bmi_rank", F.sum("ids").over(rank_window) - F.col("ids") + 1)
        .where(F.col("bmi_rank") <= places)
        .join(
            candidates.groupBy(*group_cols).agg(F.count("*").alias("group_size")),
            group_cols,
        )
    )
    return lookup_join(candidates, top_ranks, [*group_cols, "exact_bmi"]).select(
        *group_cols, "id", bmi().alias("bmi"), "bmi_rank", "group_size"
    )


def stat_percentile_in_type(spark: SparkSession, source: str) -> DataFrame:
    """Compute the rank and cumulative distribution of each creature's stat total within its primary type.

    Ties share a rank, and rows with a null stat are excluded.
    A total that overflows 64 bits is ranked normally but reported as null.
    """
    df = read_table(spark, source, BATTLE).select(
        "id", "type_1", stat_sum().alias("total")
    )
    df = df.where("total IS NOT NULL")
    counts = df.groupBy("type_1", "total").agg(F.count("*").alias("creatures"))
    running_counts = scan_aggregated(
        counts,
        ["type_1"],
        [F.desc("total")],
        stronger=sum_before("creatures"),
        type_count=group_sum("creatures"),
    )
    return lookup_join(df, running_counts, ["type_1", "total"]).selectExpr(
        "id",
        "type_1",
        "try_cast(total AS bigint) AS base_stats",
        "type_count",
        "stronger + 1 AS stats_rank",
        "(type_count - stronger) / type_count AS share_at_or_below",
    )


def bmi_rank_movers(spark: SparkSession, source: str, generation: int = 1) -> DataFrame:
    """Report how a generation's BMI ranking would change if the sources were re-extracted from the latest release.

    Each id is ranked by its highest valid BMI on both sides. Its movement is "entered", "left", "remeasured"
    (BMI changed), "displaced" (only the rank changed) or "same".
    """
    tables = {"old": BASE, "new": CREATURES}
    combined_df = stack(
        read_table(spark, source, table).select(
            "id", "gen", *MEASURES, F.lit(side).alias("side")
        )
        for side, table in tables.items()
    )
    max_bmi_df = materialize(
        get_highest_bmi(combined_df.where(in_generation(generation)), ["side"])
    )
    ranked_df = with_shared_rank(
        max_bmi_df, exact_bmi(), MEASURES, "rank", group=["side"]
    )
    rank_struct = F.struct(bmi().alias("bmi"), "exact_bmi", "rank")
    pivoted_df = ranked_df.groupBy("id").agg(
        *(
            F.max(F.when(F.col("side") == side, rank_struct)).alias(side)
            for side in tables
        )
    )
    return pivoted_df.selectExpr(
        "id",
        "old.bmi AS old_bmi",
        "new.bmi AS new_bmi",
        "old.rank AS old_rank",
        "new.rank AS new_rank",
        "old.rank - new.rank AS places_gained",
        """CASE WHEN old IS NULL THEN 'entered' WHEN new IS NULL THEN 'left'
            WHEN old.exact_bmi != new.exact_bmi THEN 'remeasured'
            WHEN old.rank != new.rank THEN 'displaced'
            ELSE 'same' END AS movement""",
    )


def bmi_outliers_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Flag BMIs more than 1.5 interquartile ranges outside the quartiles of their primary type.

    BMIs are computed from positive heights and weights and rounded to two decimals. The quartiles are exact: they
    come from running counts over each type's distinct values.
    """
    df = (
        read_table(spark, source, CREATURES)
        .where(has_positive_measures())
        .selectExpr(
            "id",
            "type_1",
            "cast(weight_kilograms / (height_meters * height_meters) AS decimal(18, 2)) AS bmi",
        )
    )
    bmi_counts = df.groupBy("type_1", "bmi").agg(F.count("*").alias("creatures"))
    running_counts = scan_aggregated(
        bmi_counts,
        ["type_1"],
        ["bmi"],
        lower=sum_before("creatures"),
        total=group_sum("creatures"),
    )
    quartiles = running_counts.rows.groupBy("type_1").agg(
        F.expr(
            "min(bmi) FILTER (WHERE 4 * (lower + creatures) >= total) AS lower_quartile"
        ),
        F.expr(
            "min(bmi) FILTER (WHERE 4 * (lower + creatures) >= 3 * total) AS upper_quartile"
        ),
    )
    outlier_side_sql = """CASE WHEN bmi > upper_quartile + 1.5 * (upper_quartile - lower_quartile) THEN 'high'
        WHEN bmi < lower_quartile - 1.5 * (upper_quartile - lower_quartile) THEN 'low' END"""
    return (
        lookup_join(df, quartiles, ["type_1"])
        .withColumn("side", F.expr(outlier_side_sql))
        .where("side IS NOT NULL")
    )


def get_highest_bmi(creatures: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the highest valid ``exact_bmi`` and its measures for each non-null id, grouped by ``group_cols``."""
    return (
        creatures.where(F.col("id").isNotNull() & has_positive_measures())
        .select(
            "id",
            *group_cols,
            F.struct(exact_bmi().alias("exact_bmi"), *MEASURES).alias("measured")
        )
        .groupBy("id", *group_cols)
        .agg(F.max("measured").alias("best"))
        .select("id", *group_cols, "best.*")
    )
