"""Profiling a CSV delivery before loading it. Raw records are aggregated map-side, never shuffled."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.csv_fields import (
    BOOLEAN,
    FIELD,
    NUMBER,
    matches_sql,
    raw_fields_sql,
    unquoted_sql,
)
from bestiary.operators.joins import lookup_join
from bestiary.operators.materialize import materialize
from bestiary.operators.shape import stack
from bestiary.schemas import CREATURES, HEADER_NAMES
from bestiary.sources.csv_folder import read_csv_records
from bestiary.sources.csv_records import REJECT_REASONS, is_header, validate_by_position

EXPECTED_HEADER = ",".join(
    HEADER_NAMES.get(name, name.upper()) for name in CREATURES.columns
)

_FIELD_COUNT = len(CREATURES.columns)
_TYPE_INFERENCE_ORDER = ("boolean", "integer", "number")


def csv_load_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each file's header validity and its counts of accepted records and of rejections by reason.

    Only a record's first validation error is counted, so the four outcomes sum to ``records``. Fields are validated
    by position, regardless of the header. This is a dry run: nothing is written.
    """
    records_df = read_csv_records(spark, source)
    is_expected_header = F.col("record_text").rlike(
        rf"(?i)\A{re.escape(EXPECTED_HEADER)}\z"
    )
    headers_df = records_df.where(is_header()).select(
        "file_name", is_expected_header.alias("as_expected")
    )
    outcomes_df = validate_by_position(records_df).selectExpr(
        "file_name", "coalesce(reason, 'accepted') AS outcome"
    )
    return (
        stack([headers_df, outcomes_df])
        .groupBy("file_name")
        .agg(
            F.coalesce(F.every("as_expected"), F.lit(False)).alias("header_ok"),
            F.count("outcome").alias("records"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in ("accepted", *REJECT_REASONS)
            ),
        )
    )


def infer_csv_schema(
    spark: SparkSession, source: str, agreeing_percent: int = 95
) -> DataFrame:
    """Infer the type at each field position from all well-formed records, without sampling.

    Selects the narrowest type that matches at least ``agreeing_percent`` of the non-empty fields, so an occasional
    ``N/A`` doesn't turn a numeric column into a string.
    """
    scale_sql = "if(contains(field, '.'), length(substring_index(field, '.', -1)), 0)"
    counts_df = (
        read_csv_records(spark, source)
        .where(~is_header())
        .where(
            matches_sql("record_text", f"{FIELD}(?:,{FIELD}){{{_FIELD_COUNT - 1}}}+")
        )
        .selectExpr(f"posexplode({raw_fields_sql('record_text')}) AS (place, raw)")
        .selectExpr("place", f"{unquoted_sql('raw')} AS field")
        .selectExpr(
            "*", f"if({matches_sql('field', NUMBER)}, {scale_sql}, NULL) AS scale"
        )
        .groupBy("place")
        .agg(
            F.count_if(F.isnull("field")).alias("empty_fields"),
            F.count("field").alias("filled_fields"),
            F.count_if(F.col("scale") == 0).alias("integer_fields"),
            F.count("scale").alias("number_fields"),
            F.count_if(F.expr(matches_sql("field", BOOLEAN))).alias("boolean_fields"),
            F.max("scale").alias("max_scale"),
        )
    )
    when_clauses = " ".join(
        f"WHEN {dtype}_fields * 100 >= filled_fields * {agreeing_percent:d} THEN '{dtype}'"
        for dtype in _TYPE_INFERENCE_ORDER
    )
    positions_df = spark.range(_FIELD_COUNT, numPartitions=1).selectExpr(
        "int(id) AS place"
    )
    return (
        positions_df.join(counts_df, "place", "left")
        .fillna(0)
        .selectExpr(
            "place + 1 AS field_position",
            "* EXCEPT (place)",
            f"CASE WHEN filled_fields = 0 THEN 'string' {when_clauses} ELSE 'string' END AS inferred_type",
        )
    )


def resent_files(spark: SparkSession, source: str) -> DataFrame:
    """List files that duplicate an earlier file under a new name, since loading both would duplicate its rows.

    Files are duplicates if they have the same records at the same positions, ignoring headers. A file's
    fingerprint sums 120 bits of each record's SHA-256, so no file has to be collected into a single task.
    """
    hash_sums = [
        f"sum(cast(conv(substr(digest, {start}, 15), 16, 10) AS decimal(28, 0)))"
        for start in (1, 16)
    ]
    files_df = materialize(
        read_csv_records(spark, source)
        .where(~is_header())
        .selectExpr(
            "file_name",
            "record_id",
            "sha2(record_no || ':' || record_text, 256) AS digest",
        )
        .groupBy("file_name")
        .agg(
            F.min("record_id").alias("arrived"),
            F.count("*").alias("records"),
            F.expr(f"concat_ws('-', {', '.join(hash_sums)}) AS fingerprint"),
        )
    )
    originals_df = (
        files_df.groupBy("fingerprint")
        .agg(
            F.min_by("file_name", "arrived").alias("first_file_name"),
            F.count("*").alias("deliveries"),
        )
        .where("deliveries > 1")
    )
    return (
        lookup_join(files_df, originals_df, ["fingerprint"])
        .where("file_name != first_file_name")
        .select("file_name", "first_file_name", "records", "deliveries")
    )
