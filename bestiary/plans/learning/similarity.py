"""Nearest-neighbour search on creature stats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import has_stats_in_range
from bestiary.functions.stat_points import pack_stats
from bestiary.operators.materialize import materialize
from bestiary.operators.neighbours import find_nearest_neighbours
from bestiary.schemas import BATTLE
from bestiary.sources.tables import read_table


def similar_creatures(
    spark: SparkSession, source: str, neighbours: int = 5
) -> DataFrame:
    """For each id, find the ``neighbours`` other ids whose six stats are nearest in Euclidean distance.

    The search is exact, and ties are broken by lowest id. Rows with a stat out of range are ignored, and ids
    whose remaining rows have conflicting stats are excluded.
    """
    points_df = (
        read_table(spark, source, BATTLE)
        .where(F.col("id").isNotNull() & has_stats_in_range())
        .groupBy("id")
        .agg(F.min(pack_stats()).alias("point"), F.max(pack_stats()).alias("highest"))
        .where("point = highest")
        .drop("highest")
    )
    return find_nearest_neighbours(materialize(points_df), neighbours)
