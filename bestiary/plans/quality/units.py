"""Check and repair heights and weights, which the base table stores in both metric and imperial units."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.paths import output_folder
from bestiary.schemas import BASE
from bestiary.session import run_concurrently
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_table

REPAIRS_TABLE = "measure_repairs"

# Maximum difference between metric and converted values, in metres or kilograms. All arithmetic uses exact decimals.
TOLERANCE = "0.1"


@dataclass(frozen=True)
class Measure:
    """A metric/imperial column pair, its exact conversion factor, and the unit often entered by mistake."""

    name: str
    metric: str
    imperial: str
    factor: str
    mistaken_unit: str
    mistaken_factor: str

    def converted_sql(self) -> str:
        return f"{self.imperial} * {self.factor}"

    def restored_sql(self) -> str:
        return (
            f"cast({self.converted_sql()} AS {BASE.types[self.metric].simpleString()})"
        )

    def agrees_sql(self, value: str) -> str:
        return f"(abs({value} - {self.converted_sql()}) <= {TOLERANCE})"

    def fault_sql(self) -> str:
        """Return SQL that classifies the error in the metric value, if it can be inferred from the imperial value."""
        return f"""CASE WHEN {self.imperial} IS NULL OR {self.imperial} <= 0 THEN NULL
            WHEN {self.metric} IS NULL THEN 'missing'
            WHEN {self.agrees_sql(self.metric)} THEN NULL
            WHEN {self.metric} <= 0 THEN 'not_positive'
            WHEN {self.agrees_sql(f"{self.metric} * {self.mistaken_factor}")} THEN '{self.mistaken_unit}' END"""


DUAL_UNIT_MEASURES = (
    Measure(
        "height", "height_meters", "height_inches", "0.0254", "centimetres", "0.01"
    ),
    Measure(
        "weight",
        "weight_kilograms",
        "weight_pounds",
        "0.45359237",
        "pounds",
        "0.45359237",
    ),
)


def unit_consistency_check(spark: SparkSession, source: str) -> DataFrame:
    """Find heights and weights whose metric and imperial values differ by more than 0.1, making the BMI unreliable.

    Returns one row per failed ``measure``, with the ``stated`` metric value and the ``converted`` imperial value.
    Measurements with a null on either side are skipped.
    """
    measure_structs = ", ".join(
        f"struct('{measure.name}' AS measure, {measure.metric} AS stated, {measure.converted_sql()} AS converted)"
        for measure in DUAL_UNIT_MEASURES
    )
    return (
        read_table(spark, source, BASE)
        .selectExpr("id", "name", f"inline(array({measure_structs}))")
        .where(f"abs(stated - converted) > {TOLERANCE}")
        .selectExpr(
            "id",
            "name",
            "measure",
            "double(stated) AS stated",
            "double(converted) AS converted",
        )
    )


def repair_measures(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Repair metric values that would distort the BMI ranking, write the base table, and return the repair log.

    A metric value is recomputed from a positive imperial value if it is "missing", "not_positive", or was entered in
    "centimetres" or "pounds". Other mismatches are left unchanged because neither value can be trusted. Extra
    columns in the base table are preserved.
    """
    base_df = read_table(spark, source, BASE, keep_extra=True)
    repaired_columns = {
        measure.metric: F.expr(
            f"if({measure.fault_sql()} IS NULL, {measure.metric}, {measure.restored_sql()})"
        )
        for measure in DUAL_UNIT_MEASURES
    }
    repair_structs = ", ".join(
        f"""struct('{measure.name}' AS measure, {measure.fault_sql()} AS cause,
            double({measure.metric}) AS stated, double({measure.restored_sql()}) AS restored)"""
        for measure in DUAL_UNIT_MEASURES
    )
    repairs_df = base_df.selectExpr(
        "id", "name", f"inline(array({repair_structs}))"
    ).where("cause IS NOT NULL")

    output_dir = output_folder(spark, target)
    _, repair_log_df = run_concurrently(
        spark,
        lambda: VersionedTable(output_dir / BASE.name).replace(
            base_df.withColumns(repaired_columns)
        ),
        lambda: VersionedTable(output_dir / REPAIRS_TABLE).replace(repairs_df),
    )
    return repair_log_df
