"""Match-up reports, computed without a pairwise self-join of the creatures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import base_stats, has_stats_in_range
from bestiary.functions.stat_points import pack_stats
from bestiary.functions.text import known_type
from bestiary.operators.joins import lookup_join
from bestiary.operators.ordered import scan_aggregated, sum_before
from bestiary.operators.skyline import find_skyline_points
from bestiary.schemas import CREATURES, STATS, TYPES, WEAKNESSES
from bestiary.sources.tables import read_table


def counter_counts(spark: SparkSession, source: str) -> DataFrame:
    """For each creature, count the faster creatures in its generation, and how many have a type it is weak to.

    One running count per type over each generation's distinct speeds gives exact results for every row. Rows
    with a null generation or speed are excluded.
    """
    df = read_table(spark, source, CREATURES).where(
        "gen IS NOT NULL AND speed IS NOT NULL"
    )
    speed_counts = (
        df.select("gen", "speed", known_type("type_1").alias("own_type"))
        .groupBy("gen", "speed")
        .agg(
            F.count("*").alias("creatures"),
            *(F.expr(f"count_if(own_type = '{name}') AS {name}") for name in TYPES),
        )
    )
    sums_by_type = {f"faster_{name}": sum_before(name) for name in TYPES}
    faster_counts = scan_aggregated(
        speed_counts,
        ["gen"],
        [F.desc("speed")],
        faster_rows=sum_before("creatures"),
        **sums_by_type,
    )
    counters_sql = " + ".join(
        f"if(nanvl({weakness}, 0) > 1, {count_col}, 0)"
        for weakness, count_col in zip(WEAKNESSES, sums_by_type, strict=True)
    )
    return lookup_join(
        df.select("id", "gen", "speed", *WEAKNESSES), faster_counts, ["gen", "speed"]
    ).selectExpr("id", "gen", "speed", "faster_rows", f"{counters_sql} AS counters")


def stat_skyline(spark: SparkSession, source: str) -> DataFrame:
    """Return the creatures on each generation's skyline (Pareto frontier) over the six stats.

    A creature is dominated if another is at least as good in every stat and better in one. Rows with identical
    stats don't dominate each other, and rows with a stat out of range are excluded.
    """
    df = (
        read_table(spark, source, CREATURES)
        .where(F.col("gen").isNotNull() & has_stats_in_range())
        .select(
            "id",
            "gen",
            *STATS,
            base_stats().alias("base_stats"),
            pack_stats().alias("point"),
        )
    )
    return lookup_join(
        df, find_skyline_points(df, "gen"), ["gen", "point"], "semi"
    ).drop("point")
