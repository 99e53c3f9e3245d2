"""Column-level validation rules and profiling statistics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, LongType, StringType

from bestiary.functions.sql import sql_array, sql_string_literal
from bestiary.operators.shape import create_literal_df, stack
from bestiary.paths import output_folder
from bestiary.schemas import (
    BASE,
    BATTLE,
    BATTLE_WEAKNESSES,
    HIGHEST_STAT,
    LOWEST_STAT,
    REFRESH_SOURCES,
    REPRO,
    STATS,
    TYPES,
    WEAKNESS_FACTORS,
    DeclaredTable,
)
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_refresh_sources

VIOLATIONS_TABLE = "rule_offenders"

# The SQL predicate that each value must satisfy, by table and column.
VALUE_RULES = {
    BASE.name: {
        "gen": "BETWEEN 1 AND 9",
        "height_meters": "> 0",
        "weight_kilograms": "> 0",
    },
    BATTLE.name: {
        **dict.fromkeys(
            ("type_1", "type_2"),
            f"IN ({', '.join(sql_string_literal(name.title()) for name in TYPES)})",
        ),
        **dict.fromkeys(STATS, f"BETWEEN {LOWEST_STAT} AND {HIGHEST_STAT}"),
        **dict.fromkeys(
            BATTLE_WEAKNESSES,
            f"IN ({', '.join(f'{factor}D' for factor in WEAKNESS_FACTORS)})",
        ),
    },
    REPRO.name: {"egg_steps": "> 0"},
}

_SOURCE_COLUMNS = [
    (table.name, name) for table in REFRESH_SOURCES for name in table.columns
]


def value_rule_checks(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate the metrics' input columns against ``VALUE_RULES`` and count the violations per column.

    Nulls are counted but are not violations. Each invalid value is stored with its table, column and id.
    """
    source_dfs = dict(
        zip(VALUE_RULES, read_refresh_sources(spark, source), strict=True)
    )
    violations_df = stack(
        _find_violations(source_dfs[name], name, rules)
        for name, rules in VALUE_RULES.items()
    )
    violation_counts_df = (
        VersionedTable(output_folder(spark, target) / VIOLATIONS_TABLE)
        .replace(violations_df)
        .groupBy("table_name", "column_name")
        .agg(
            F.count("*").alias("failed_rows"),
            F.count_distinct("id").alias("failed_ids"),
        )
    )
    totals_df = stack(
        _count_rule_results(source_dfs[name], name, rules)
        for name, rules in VALUE_RULES.items()
    )
    return totals_df.join(
        violation_counts_df, ["table_name", "column_name"], "left"
    ).fillna(0)


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the null count, exact distinct count, numeric range and maximum string length of each source column.

    Each table is scanned once. Values are counted with map-side aggregation, so low-cardinality columns
    add very little shuffle data.
    """
    stats_df = (
        stack(
            map(_unpivot_values, REFRESH_SOURCES, read_refresh_sources(spark, source))
        )
        .groupBy("slot", "whole", "number", "text")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "is_null", F.expr("whole IS NULL AND number IS NULL AND text IS NULL")
        )
        .withColumn("number", F.nanvl("number", F.lit(None)))
        .groupBy("slot")
        .agg(
            F.sum("copies").alias("total_rows"),
            F.sum(F.when(F.col("is_null"), F.col("copies"))).alias("null_rows"),
            F.count_if(~F.col("is_null")).alias("distinct_values"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.max(F.length("text")).cast("bigint").alias("max_length"),
        )
    )
    columns = [
        (_SOURCE_COLUMNS.index((table.name, name)), table.name, name, ordinal)
        for table in REFRESH_SOURCES
        for ordinal, name in enumerate(table.columns, start=1)
    ]
    columns_df = create_literal_df(
        spark, columns, "slot int, table_name string, column_name string, ordinal int"
    )
    return (
        columns_df.join(stats_df, "slot", "left")
        .fillna(0, ["total_rows", "null_rows", "distinct_values"])
        .drop("slot")
    )


def _find_violations(
    rows: DataFrame, table: str, rules: Mapping[str, str]
) -> DataFrame:
    invalid_values = ", ".join(
        f"if(NOT {name} {rule}, string({name}), NULL)" for name, rule in rules.items()
    )
    violations_expr = f"""zip_with({sql_array(rules)}, array({invalid_values}),
        (name, value) -> if(value IS NULL, NULL, struct(name AS column_name, value AS value)))"""
    return rows.selectExpr(
        f"'{table}' AS table_name", "id", f"inline(array_compact({violations_expr}))"
    )


def _count_rule_results(
    rows: DataFrame, table: str, rules: Mapping[str, str]
) -> DataFrame:
    count_structs = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows)"
        for name in rules
    )
    return rows.selectExpr(f"array({count_structs}) AS counts").selectExpr(
        f"'{table}' AS table_name", "inline(counts)"
    )


def _unpivot_values(table: DeclaredTable, rows: DataFrame) -> DataFrame:
    """Unpivot to one row per value, where ``slot`` is the column's index in ``_SOURCE_COLUMNS``."""
    stack_args = [
        _cell_sql(_SOURCE_COLUMNS.index((table.name, name)), name, data_type)
        for name, data_type in table.types.items()
    ]
    return rows.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (slot, whole, number, text)"
    )


def _cell_sql(column_index: int, name: str, data_type: DataType) -> str:
    """Return SQL that casts a value to the unpivoted schema. ``whole`` distinguishes integers equal as doubles."""
    is_string = isinstance(data_type, StringType)
    is_fractional = isinstance(data_type, DecimalType | DoubleType)
    integer_expr = "NULL" if is_string or is_fractional else name
    number_expr = name if is_fractional or isinstance(data_type, LongType) else "NULL"
    text_expr = name if is_string else "NULL"
    return f"{column_index}, bigint({integer_expr}), double({number_expr}), string({text_expr})"
