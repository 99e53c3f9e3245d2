"""Grouped summaries of the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import (
    bmi,
    egg_hatch_time,
    has_positive_measures,
    mean,
    stat_sum,
)
from bestiary.functions.text import known_type
from bestiary.operators.ordered import group_sum, scan_aggregated, sum_before
from bestiary.plans.profile.build import join_sources
from bestiary.schemas import BASE, CREATURES, REPRO, TYPES, WEAKNESSES
from bestiary.sources.tables import read_refresh_sources, read_table


def type_generation_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the joined sources by generation and primary type, with both subtotals and a grand total.

    ``grouping_level`` distinguishes a subtotal from a group with a null key. The mean BMI excludes non-positive
    heights and weights.
    """
    base_df, battle_df, repro_df = read_refresh_sources(spark, source)
    projected_dfs = [
        base_df.select(
            "id",
            "gen",
            "is_legendary",
            F.when(has_positive_measures(), bmi()).alias("bmi"),
        ),
        battle_df.select("id", "type_1", stat_sum().alias("stats")),
        repro_df.select("id", egg_hatch_time().alias("hatch")),
    ]
    # The cube expands each input row into four, so pre-aggregate to the finest grain first.
    preaggregated_df = (
        join_sources(projected_dfs)
        .groupBy("gen", "type_1")
        .agg(
            F.count("*").alias("creatures"),
            F.count_if("is_legendary").alias("legendaries"),
            *(F.sum(name).alias(f"{name}_total") for name in ("stats", "bmi")),
            *(F.count(name).alias(f"{name}_rows") for name in ("stats", "bmi")),
            F.max("hatch").alias("hatch"),
        )
    )
    summary_df = preaggregated_df.cube("gen", "type_1").agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'gen_type', 'gen', 'type', 'all') AS grouping_level"
        ),
        F.sum("creatures").alias("creatures"),
        F.sum("legendaries").alias("legendaries"),
        mean(F.sum("stats_total"), F.sum("stats_rows")).alias("mean_base_stats"),
        mean(F.sum("bmi_total"), F.sum("bmi_rows")).alias("mean_bmi"),
        F.max("hatch").alias("max_hatch_time"),
    )
    return summary_df.selectExpr("grouping_level", "* EXCEPT (grouping_level)")


def hatch_time_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Report the creature count and mean capture rate for each generation and hatch time.

    ``running_share`` is the fraction of the generation with that hatch time or a shorter one; null hatch times
    sort last.
    """
    source_dfs = [read_table(spark, source, table) for table in (BASE, REPRO)]
    hatch_counts = (
        join_sources(source_dfs, columns=["gen", "egg_steps", "capturing_rate"])
        .groupBy("gen", egg_hatch_time().alias("egg_hatch_time"))
        .agg(
            F.count("*").alias("creatures"),
            F.avg("capturing_rate").alias("mean_capturing_rate"),
        )
    )
    sort_order = [F.asc_nulls_last("egg_hatch_time")]
    running_counts = scan_aggregated(
        hatch_counts,
        ["gen"],
        sort_order,
        lower=sum_before("creatures"),
        total=group_sum("creatures"),
    )
    return running_counts.rows.selectExpr(
        *hatch_counts.columns, "(lower + creatures) / total AS running_share"
    )


def weakness_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Count the immune, resistant and weak creatures for each attacking type and defending primary type.

    The primary type is normalised for case and whitespace. Unknown types are excluded, as are factors that are
    null, negative or not finite.
    """
    factor_cols = [
        F.col(column).alias(name)
        for column, name in zip(WEAKNESSES, TYPES, strict=True)
    ]
    # Weaknesses are determined by the types, so pre-aggregating leaves few rows to unpivot.
    return (
        read_table(spark, source, CREATURES)
        .groupBy("type_1", *WEAKNESSES)
        .agg(F.count("*").alias("copies"))
        .withColumn("defending_type", known_type("type_1"))
        .unpivot(["defending_type", "copies"], factor_cols, "attacking_type", "factor")
        .where(
            "defending_type IS NOT NULL AND factor >= 0 AND factor < double('Infinity')"
        )
        .groupBy("defending_type", "attacking_type")
        .agg(
            F.expr("sum(copies) AS creatures"),
            F.expr("sum(if(factor = 0, copies, 0)) AS immune"),
            F.expr("sum(if(factor > 0 AND factor < 1, copies, 0)) AS resistant"),
            F.expr("sum(if(factor > 1, copies, 0)) AS weak"),
            F.expr("sum(factor * copies) / sum(copies) AS mean_factor"),
        )
    )
