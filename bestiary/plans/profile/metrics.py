"""Standalone versions of the refresh steps, each run over the whole catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import (
    MEASURES,
    bmi,
    egg_hatch_time,
    exact_bmi,
    row_metrics,
)
from bestiary.operators.joins import with_group_size
from bestiary.operators.ranking import with_ordinal_rank, with_shared_rank
from bestiary.plans.profile.build import FRAME_RULES, read_joined_sources
from bestiary.schemas import BASE, BATTLE, CREATURES, REPRO
from bestiary.sources.tables import read_table


def join_three_sources(spark: SparkSession, source: str) -> DataFrame:
    """Inner join the base, battle and reproduction tables into one wide table with normalized column names.

    Ids that are null or missing from any source are dropped. A duplicate id produces every combination of its
    rows.
    """
    return read_joined_sources(spark, source)


def row_metrics_all_creatures(spark: SparkSession, source: str) -> DataFrame:
    """Compute the stat total, hatch time and BMI for each row of the wide table, without failing on any value.

    ``bmi`` matches the SQL refresh. ``bmi_single`` matches the main refresh, which squares the height as a
    32-bit float and returns infinity for a zero height.
    """
    return read_table(spark, source, CREATURES).select(
        "id", *row_metrics(), FRAME_RULES.bmi().alias("bmi_single")
    )


def type_group_size(spark: SparkSession, source: str) -> DataFrame:
    """For each battle row, count the rows with exactly the same primary type, treating null as its own type."""
    return with_group_size(
        read_table(spark, source, BATTLE).select("id", "type_1"),
        ["type_1"],
        "type_count",
    )


def bmi_ordinal_rank(spark: SparkSession, source: str) -> DataFrame:
    """Assign ordinal ranks to all creatures by descending BMI, as the main refresh does for one generation.

    Ties are broken by id. NaN ranks ahead of infinity, and rows with a null BMI are unranked and don't affect others.
    """
    bmi_df = read_table(spark, source, BASE).select(
        "id", FRAME_RULES.bmi().alias("bmi")
    )
    return with_ordinal_rank(bmi_df, F.col("bmi"), ["id"], "bmi_rank")


def bmi_competition_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank all creatures by BMI, as the SQL refresh does for one generation.

    Rows with the same exact quotient share a rank, leaving a gap after them. Rows with a null BMI all rank first.
    """
    return rank_by_bmi(read_table(spark, source, BASE))


def hatch_time_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Rank all creatures by descending hatch time, a skewed key where half the rows may share one value.

    ``ordinal_rank`` breaks ties by id and leaves null hatch times unranked. ``shared_rank`` gives tied rows the same
    rank and puts nulls first.
    """
    hatch_time_df = read_table(spark, source, REPRO).select(
        "id", egg_hatch_time().alias("egg_hatch_time")
    )
    hatch_time = F.col("egg_hatch_time")
    ranked = with_ordinal_rank(hatch_time_df, hatch_time, ["id"], "ordinal_rank")
    return with_shared_rank(ranked, hatch_time, ["egg_hatch_time"], "shared_rank")


def rank_by_bmi(creatures: DataFrame) -> DataFrame:
    """Return (id, bmi, bmi_rank) for each row, giving tied rows the same rank."""
    ranked = with_shared_rank(
        creatures.select("id", *MEASURES), exact_bmi(), MEASURES, "bmi_rank"
    )
    return ranked.select("id", bmi().alias("bmi"), "bmi_rank")
