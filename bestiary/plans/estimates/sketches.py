"""Approximate ranks, quantiles and distinct counts, using mergeable sketches to minimize shuffling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import bmi, row_metrics
from bestiary.functions.sql import sql_array
from bestiary.schemas import BASE, CHANGES, CREATURES
from bestiary.sources.tables import read_table

QUANTILE_LEVELS = (0.1, 0.5, 0.9, 0.99)

_SEARCH_STEPS = 10
_BANDS = 2**_SEARCH_STEPS
# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_REGISTER_BITS = 14


def approx_bmi_rank(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each creature's BMI rank to within 0.1% of the row count, in two scans and without a sort.

    The first scan computes the boundaries of 1,024 equal-frequency BMI buckets. The second finds each row's
    bucket by binary search and assigns the bucket's midpoint rank.
    """
    df = read_table(spark, source, BASE).select("id", bmi().alias("bmi"))
    levels = ", ".join(f"{1 - i / _BANDS}D" for i in range(1, _BANDS))
    bmi_count, bounds = df.selectExpr(
        "count(bmi)", f"percentile_approx(bmi, array({levels}), 10000) AS cuts"
    ).first()
    if not bmi_count:
        return df.selectExpr("*", "bigint(NULL) AS rank_estimate")
    steps = sql_array((2**power for power in reversed(range(_SEARCH_STEPS))), "int")
    bounds_desc = sql_array(bounds, "double")
    bucket = f"aggregate({steps}, 0, (band, step) -> band + if({bounds_desc}[band + step - 1] > bmi, step, 0))"
    midpoint_rank = f"1 + floor(({bucket} + 0.5D) * {bmi_count} / {_BANDS})"
    return df.selectExpr(
        "*", f"if(bmi IS NULL, NULL, {midpoint_rank}) AS rank_estimate"
    )


def approx_metric_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quantiles of BMI, stat total and hatch time for each primary type, in one scan.

    Each estimate is an actual value from its group, with a relative rank error of at most 0.5%.
    ``value_count`` is exact.
    """
    metrics_df = read_table(spark, source, CREATURES).select("type_1", *row_metrics())
    return (
        metrics_df.unpivot("type_1", None, "metric", "value")
        .where("value IS NOT NULL")
        .groupBy("type_1", "metric")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", QUANTILE_LEVELS, 2000).alias("estimate"),
        )
        .withColumn("quantile_level", F.lit(list(QUANTILE_LEVELS)))
        .select(
            "type_1",
            "metric",
            "value_count",
            F.inline(F.arrays_zip("quantile_level", "estimate")),
        )
        .select("type_1", "metric", "quantile_level", "value_count", "estimate")
    )


def approx_changed_creatures(spark: SparkSession, source: str) -> DataFrame:
    """Return each UTC day's exact change count and approximate distinct ids for the day and its trailing week.

    The weekly estimate merges seven daily sketches, so each change is processed only once.
    """
    daily_df = (
        read_table(spark, source, CHANGES)
        .where("id IS NOT NULL")
        .selectExpr("change_id", "id", "date(changed_at) AS day")
        .distinct()
        .groupBy("day")
        .agg(
            F.count("*").alias("changes"),
            F.hll_sketch_agg("id", _REGISTER_BITS).alias("sketch"),
        )
    )
    return (
        daily_df.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy(F.date_add("day", "days_later").alias("change_day"))
        .agg(
            F.expr("max(changes) FILTER (WHERE days_later = 0) AS changes"),
            F.expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE days_later = 0) AS day_ids"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_ids"),
        )
        .where("changes IS NOT NULL")
    )
