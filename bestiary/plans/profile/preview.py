"""Preview the effect of SQL model edits before deploying them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from bestiary.functions.metrics import exact_bmi_sql
from bestiary.functions.sql import sql_name, sql_string_literal
from bestiary.operators.joins import lookup_join
from bestiary.operators.keys import one_row_per_key
from bestiary.operators.materialize import materialize, shared_store
from bestiary.operators.shape import project, stack, with_plain_names
from bestiary.paths import output_folder
from bestiary.plans.profile.sql_models import ROW_MODELS, PROFILE_TABLE, SqlModels
from bestiary.session import run_concurrently
from bestiary.sinks.catalog import Namespace
from bestiary.sinks.versioned import VersionedTable

# Proposed edits: compute BMI from the imperial measurements, and hatch time in cycles of 256 steps.
IMPERIAL_EDITS = {
    "bmi": f"""SELECT ${{carried}},
        try_divide(double(703 * weight_pounds * 100), pow(height_inches * 10, 2)) AS bmi,
        {exact_bmi_sql("weight_pounds", "height_inches")} AS exact_bmi
        FROM ${{creatures}} AS creature""",
    "hatch": """SELECT ${carried}, egg_steps div 256 + if(egg_steps % 256 > 0, 1, 0) AS egg_hatch_time
        FROM ${creatures} AS creature""",
}


def preview_model_edit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    namespace: str | None = None,
    trial_namespace: str | None = None,
    edits: Mapping[str, str] = IMPERIAL_EDITS,
    generation: int = 1,
) -> DataFrame:
    """Build the models with ``edits`` (SQL by model name) in a trial namespace and diff against the live profile.

    Returns one row per id and column whose distinct values differ between the two profiles, with each side's maximum
    numeric value. The live models are built only if missing from ``target``; the trial never modifies them.
    """
    live = Namespace(output_folder(spark, target), namespace)
    if (trial_namespace or "").lower() == live.name.lower():
        raise ValueError("the trial needs a namespace of its own")
    trial = Namespace(live.folder / "trial", trial_namespace)
    live_table = VersionedTable(live.folder / PROFILE_TABLE)
    # If only downstream models are edited, both builds share the filtered rows, so the sources are joined only once.
    store = shared_store() if set(edits or {}).isdisjoint(ROW_MODELS) else materialize
    profile_dfs = run_concurrently(
        spark,
        lambda: (
            live_table.read()
            if live_table.exists()
            else SqlModels(live).build(source, generation, store)
        ),
        lambda: SqlModels(trial, edits).build(source, generation, store),
    )
    return _diff_profiles(*map(with_plain_names, profile_dfs))


def _diff_profiles(live_df: DataFrame, trial_df: DataFrame) -> DataFrame:
    """Diff two profiles, comparing column checksums first so that only changed columns are shuffled.

    A single shuffle by id handles ids with at most one distinct row per side. Only the rest are compared by value set.
    """
    combined_df = stack(
        [
            live_df.withColumn("_is_live", F.lit(True)),
            trial_df.withColumn("_is_live", F.lit(False)),
        ]
    )
    fields = combined_df.drop("_is_live").schema
    json_exprs = map(_json_sql, fields)
    delta_exprs = [
        f"sum(cast(xxhash64(id, {expr}) AS decimal(20)) * if(_is_live, 1, -1))"
        for expr in json_exprs
    ]
    changed = [
        field
        for field, delta in zip(
            fields, combined_df.selectExpr(delta_exprs).first(), strict=True
        )
        if delta
    ]

    diff_fields = changed or [fields["id"]]
    combined_df = project(
        combined_df,
        [
            "id",
            "_is_live",
            *(field.name for field in diff_fields if field.name != "id"),
        ],
    )
    value_exprs = [
        f"{_comparable_sql(field)} AS value_{index}"
        for index, field in enumerate(diff_fields)
    ]
    sides = {
        "live": combined_df.where("_is_live"),
        "trial": combined_df.where("NOT _is_live"),
    }
    per_id_df = materialize(
        one_row_per_key(
            {side: df.selectExpr("id", *value_exprs) for side, df in sides.items()},
            "id",
        )
    )
    has_conflict = F.col("live_varies") | F.col("trial_varies")
    conflicts_df = lookup_join(
        combined_df, per_id_df.where(has_conflict).select("id"), ["id"], "semi"
    )
    return _diff_rows(per_id_df.where(~has_conflict), diff_fields).unionByName(
        _diff_value_sets(conflicts_df, diff_fields)
    )


def _diff_rows(per_id_df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Compare the single ``live`` and ``trial`` rows for each id. Either may be missing."""

    def diff_sql(index: int, field: StructField) -> str:
        live = f"live.value_{index}"
        trial = f"trial.value_{index}"
        # Adding zero normalizes -0.0 to 0.0.
        numeric_exprs = [
            f"double({value if _is_numeric(field) else 'NULL'}) + 0D"
            for value in (live, trial)
        ]
        return f"""struct({sql_string_literal(field.name)} AS column_name,
            {numeric_exprs[0]} AS live_value, {numeric_exprs[1]} AS trial_value,
            live IS NULL OR trial IS NULL OR NOT {live} <=> {trial} AS differs)"""

    diff_structs = ", ".join(
        diff_sql(index, field) for index, field in enumerate(fields)
    )
    return (
        per_id_df.selectExpr("id", f"inline(array({diff_structs}))")
        .where("differs")
        .drop("differs")
    )


def _diff_value_sets(
    combined_df: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Compare the distinct live and trial values for each id and column."""

    def cell_sql(field: StructField) -> str:
        number_expr = (
            f"double({sql_name(field.name) if _is_numeric(field) else 'NULL'})"
        )
        # Doubles need no text form: the numeric value is lossless, and grouping by it treats -0.0 and 0.0 as equal.
        text_expr = (
            "string(NULL)"
            if field.dataType.typeName() == "double"
            else _json_sql(field)
        )
        return f"struct({sql_string_literal(field.name)} AS column_name, {text_expr} AS text, {number_expr} AS number)"

    return (
        combined_df.selectExpr(
            "id", "_is_live", f"inline(array({', '.join(map(cell_sql, fields))}))"
        )
        .groupBy("id", "column_name", "text", "number")
        .agg(
            F.bool_or("_is_live").alias("in_live"),
            F.bool_or(~F.col("_is_live")).alias("in_trial"),
        )
        .groupBy("id", "column_name")
        .agg(
            F.expr("max(if(in_live, number, NULL)) AS live_value"),
            F.expr("max(if(in_trial, number, NULL)) AS trial_value"),
            F.expr("bool_or(in_live != in_trial) AS differs"),
        )
        .where("differs")
        .drop("differs")
    )


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _json_sql(field: StructField) -> str:
    return f"to_json(array({sql_name(field.name)}))"


def _comparable_sql(field: StructField) -> str:
    """Return SQL that keeps numbers as is and serializes other values to JSON, since not all types are comparable."""
    return sql_name(field.name) if _is_numeric(field) else _json_sql(field)
