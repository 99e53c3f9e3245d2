"""Validate raw CSV records and parse them as creatures. Each record is validated independently and none is dropped.

Validation adds two columns to every non-header record: a rejection ``reason`` (null if valid) and ``arranged``, the
record text in declared column order. ``get_accepted_records`` and ``get_rejected_records`` then split the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.functions.csv_fields import (
    WELL_FORMED_RECORD,
    fault_sql,
    matches_sql,
    first_invalid_column_sql,
    raw_fields_sql,
    structure_error_sql,
    unquoted_sql,
    parse_record_sql,
)
from bestiary.functions.sql import sql_array, sql_string_literal
from bestiary.operators.joins import lookup_join
from bestiary.operators.materialize import materialize
from bestiary.schemas import CREATURES, CSV_RECORDS, HEADER_NAMES

REJECT_REASONS = ("bad_quoting", "bad_field_count", "bad_value")


def is_header() -> Column:
    return F.col("record_no") == 1


def validate_by_position(records: DataFrame) -> DataFrame:
    """Validate records, mapping fields to the declared columns by position."""
    reason = fault_sql("record_text", CREATURES.types)
    return records.where(~is_header()).selectExpr(
        "*", "record_text AS arranged", f"{reason} AS reason"
    )


def validate_by_header(records: DataFrame) -> DataFrame:
    """Validate records, mapping fields to columns using each file's header.

    Missing columns are left empty. Non-empty values in unknown columns are stored in ``extra_fields`` as
    ``name=value;...``. Two additional rejection reasons apply: "no_header" and "bad_header".
    """
    with_layout = lookup_join(
        records.where(~is_header()), _parse_file_layouts(records), ["file_name"], "left"
    )
    # Only files whose header differs from the declared columns have ``places`` and need splitting into fields.
    with_fields = with_layout.selectExpr(
        "*", f"if(places IS NULL, NULL, {raw_fields_sql('record_text')}) AS fields"
    )
    extra_field_sql = f"extra.name || '=' || {unquoted_sql('get(fields, extra.place)')}"
    reordered_df = with_fields.selectExpr(
        *records.columns,
        "coalesce(array_join(transform(places, place -> get(fields, place)), ',', ''), record_text) AS arranged",
        f"nullif(array_join(transform(extras, extra -> {extra_field_sql}), ';'), '') AS extra_fields",
        f"""CASE WHEN has_header IS NULL THEN 'no_header'
            WHEN width IS NULL THEN 'bad_header'
            WHEN places IS NOT NULL THEN {structure_error_sql("record_text", "width")} END AS reason""",
    )
    reason = F.coalesce("reason", F.expr(fault_sql("arranged", CREATURES.types)))
    return materialize(reordered_df.withColumn("reason", reason))


def get_accepted_records(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the valid records and return ``record_id``, the 42 declared columns and any ``extra_columns``."""
    parsed_df = validated_df.where("reason IS NULL").selectExpr(
        "*", f"{parse_record_sql('arranged', CREATURES.types)} AS parsed"
    )
    cast_exprs = [
        f"cast(parsed.{name} AS {dtype.simpleString()}) AS {name}"
        for name, dtype in CREATURES.types.items()
    ]
    return parsed_df.selectExpr("record_id", *cast_exprs, *extra_columns)


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the raw invalid records with their ``reason`` and, for invalid values, the ``bad_column``."""
    bad_column_sql = f"if(reason = 'bad_value', {first_invalid_column_sql('arranged', CREATURES.types)}, NULL)"
    return validated_df.where("reason IS NOT NULL").selectExpr(
        *CSV_RECORDS.columns, "reason", f"{bad_column_sql} AS bad_column"
    )


def _parse_file_layouts(records: DataFrame) -> DataFrame:
    """Parse each file's header into its field count, declared column positions and extra columns."""
    declared_sql = sql_array(CREATURES.columns)
    alias_cases = " ".join(
        f"WHEN {sql_string_literal(header.lower())} THEN '{name}'"
        for name, header in HEADER_NAMES.items()
    )
    names_sql = f"""transform(
        transform({raw_fields_sql("header")}, raw -> lower({unquoted_sql("raw")})),
        name -> CASE name {alias_cases} ELSE name END)"""
    position_sql = "int(array_position(names, name)) - 1"
    return (
        records.where(is_header())
        .groupBy("file_name")
        .agg(F.min_by("record_text", "record_id").alias("header"))
        .selectExpr(
            "file_name",
            f"if({matches_sql('header', WELL_FORMED_RECORD)}, {names_sql}, NULL) AS names",
        )
        .selectExpr(
            "file_name",
            "true AS has_header",
            "array_size(names) AS width",
            f"if(names != {declared_sql}, transform({declared_sql}, name -> {position_sql}), NULL) AS places",
            f"""transform(array_except(array_compact(names), {declared_sql}),
                name -> struct(name AS name, {position_sql} AS place)) AS extras""",
        )
    )
