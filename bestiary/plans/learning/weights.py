"""Imputing missing weights so that BMI can be computed for those creatures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import has_positive_measures
from bestiary.operators.joins import lookup_join
from bestiary.paths import output_folder
from bestiary.schemas import CREATURES
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_table

FITS_TABLE = "weight_fits"
MIN_ROWS_PER_TYPE = 30


def impute_missing_weight(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Impute missing weights from height and compute the resulting BMI.

    Weight is modelled as a power law of height. Primary types with enough rows get their own fit, and the rest fall
    back to the overall fit; ``fit_used`` indicates which. The fits are saved. Non-positive weights are treated as
    missing.
    """
    creatures_df = read_table(spark, source, CREATURES)
    fits_df = VersionedTable(output_folder(spark, target) / FITS_TABLE).replace(
        fit_weight_curves(creatures_df)
    )
    overall_fit = (
        fits_df.where("fit_used = 'overall'")
        .select("fit_used", "intercept", "slope")
        .first()
    )

    missing_df = creatures_df.where(
        "height_meters > 0 AND (weight_kilograms IS NULL OR weight_kilograms <= 0)"
    )
    return (
        lookup_join(missing_df, fits_df.where("fit_used = 'type'"), ["type_1"], "left")
        .fillna(overall_fit.asDict() if overall_fit else {"fit_used": "none"})
        .withColumn(
            "estimated_kilograms", F.expr("exp(intercept + slope * ln(height_meters))")
        )
        .withColumn(
            "estimated_bmi",
            F.expr("estimated_kilograms / (height_meters * height_meters)"),
        )
        .select(
            "id",
            "type_1",
            "height_meters",
            "fit_used",
            "estimated_kilograms",
            "estimated_bmi",
        )
    )


def fit_weight_curves(creatures_df: DataFrame) -> DataFrame:
    """Fit least-squares regressions of ln(weight) on ln(height), overall and per primary type, in one aggregation."""
    regression_args = "ln(weight_kilograms), ln(height_meters)"
    return (
        creatures_df.where(has_positive_measures())
        .rollup("type_1")
        .agg(
            F.expr("if(grouping(type_1) = 1, 'overall', 'type') AS fit_used"),
            F.count("*").alias("training_rows"),
            F.expr(f"regr_intercept({regression_args}) AS intercept"),
            F.expr(f"regr_slope({regression_args}) AS slope"),
            F.expr("min(height_meters) < max(height_meters) AS heights_vary"),
        )
        .where("heights_vary")
        .where(
            f"fit_used = 'overall' OR type_1 IS NOT NULL AND training_rows >= {MIN_ROWS_PER_TYPE}"
        )
        .drop("heights_vary")
    )
