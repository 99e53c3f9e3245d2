"""Per-creature metrics. The SQL expressions are shared by the DataFrame jobs and the SQL models."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bestiary.schemas import HIGHEST_STAT, LOWEST_STAT, STATS

Precision = Literal["single", "double", "decimal"]
ZeroHeight = Literal["null", "infinity", "error"]

# Input columns for the BMI.
MEASURES = ("weight_kilograms", "height_meters")
# Input columns for the profile's metrics, type counts and ranks.
METRIC_INPUTS = ("gen", "type_1", "egg_steps", *MEASURES, *STATS)

# Sum as decimals so partial sums cannot overflow; only a final total beyond 64 bits overflows to null.
_STAT_SUM_SQL = " + ".join(f"cast({stat} AS decimal(19, 0))" for stat in STATS)
BASE_STATS_SQL = f"try_cast({_STAT_SUM_SQL} AS bigint)"

# Use integer arithmetic because double division loses precision above 2^53 steps.
HATCH_TIME_SQL = "egg_steps div 100 + if(egg_steps % 100 > 0, 1, 0)"

# BMI numerator and denominator for each precision. For "double" both are scaled to integers
# first, so only the division is inexact and equal fractions give the same double.
_BMI_TERMS = {
    "single": (
        "double(weight_kilograms)",
        "double(float(height_meters) * float(height_meters))",
    ),
    "double": (
        "rint(double(weight_kilograms) * 10000)",
        "pow(rint(double(height_meters) * 100), 2)",
    ),
    "decimal": ("weight_kilograms", "height_meters * height_meters"),
}
_ZERO_HEIGHT_SQL = {
    "null": "NULL",
    "infinity": "double(weight_kilograms) * double('Infinity')",
    "error": "raise_error('a height of zero has no BMI')",
}


def exact_bmi_sql(
    weight: str = "weight_kilograms", height: str = "height_meters"
) -> str:
    """Return SQL for an exact sort key for weight / height^2, as a struct because 38 digits are not enough.

    The reciprocal has a denominator below 10^10, so its integer part and 27 decimal places distinguish any two
    unequal quotients.
    """
    height_squared = f"({height} * {height})"
    remainder = f"try_mod({height_squared}, {weight})"
    return f"""CASE WHEN {height} != 0 AND {weight} IS NOT NULL THEN struct(
        signum({weight}) AS sign,
        -try_divide({height_squared} - {remainder}, {weight}) AS whole,
        -try_divide(cast({remainder} AS decimal(38, 28)), {weight}) AS fraction) END"""


def bmi_sql(precision: Precision = "double", zero_height: ZeroHeight = "null") -> str:
    if precision == "decimal" and zero_height == "infinity":
        raise ValueError("a decimal BMI cannot be infinite")
    quotient = "({}) / ({})".format(*_BMI_TERMS[precision])
    if precision == "decimal":
        quotient = f"cast({quotient} AS decimal(20, 7))"
    return f"""CASE WHEN height_meters != 0 THEN {quotient}
        WHEN height_meters = 0 AND weight_kilograms IS NOT NULL THEN {_ZERO_HEIGHT_SQL[zero_height]} END"""


def bmi(precision: Precision = "double", zero_height: ZeroHeight = "null") -> Column:
    """Return the BMI in kg/m^2, or null if weight or height is null.

    "single" squares the height as a 32-bit float, and "decimal" keeps seven decimal places. Depending on
    ``zero_height``, a zero height gives null, gives a signed infinity (NaN for a zero weight), or fails the job.
    """
    return F.expr(bmi_sql(precision, zero_height))


def exact_bmi() -> Column:
    """Return a sort key that preserves the order and ties of the unrounded BMI, or null if the BMI is undefined."""
    return F.expr(exact_bmi_sql())


def base_stats() -> Column:
    """Return the sum of the six stats, or null if any stat is null or the sum overflows 64 bits."""
    return F.expr(BASE_STATS_SQL)


def stat_sum() -> Column:
    """Return the sum of the six stats as an overflow-safe decimal, or null if any stat is null."""
    return F.expr(_STAT_SUM_SQL)


def mean(total: Column, count: Column) -> Column:
    """Compute the mean from an exact total as a double, since Spark's decimal avg adds only four digits of scale."""
    return F.try_divide(total.cast("double"), count)


def egg_hatch_time() -> Column:
    """Return egg steps divided by 100, rounded up."""
    return F.expr(HATCH_TIME_SQL)


def row_metrics() -> list[Column]:
    """Return the three row-level metrics, aliased to their published column names."""
    return [
        base_stats().alias("base_stats"),
        egg_hatch_time().alias("egg_hatch_time"),
        bmi().alias("bmi"),
    ]


def has_positive_measures() -> Column:
    """Check whether height and weight are both positive."""
    return F.expr("height_meters > 0 AND weight_kilograms > 0")


def has_stats_in_range() -> Column:
    """Check whether all six stats are within the valid range."""
    return F.expr(
        " AND ".join(
            f"{stat} BETWEEN {LOWEST_STAT} AND {HIGHEST_STAT}" for stat in STATS
        )
    )
