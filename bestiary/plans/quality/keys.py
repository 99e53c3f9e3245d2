"""Join key audits and table diffs by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from bestiary.functions.sql import sql_array
from bestiary.operators.joins import lookup_join
from bestiary.operators.keys import count_per_key, group_by_key, one_row_per_key
from bestiary.operators.materialize import materialize, materialize_with_size
from bestiary.operators.shape import project, stack
from bestiary.schemas import CREATURES, REFRESH_SOURCES
from bestiary.sources.tables import read_refresh_sources, read_table

# Columns to compare for each source. steel_weakness is excluded because it is known to be wrong in older extracts.
_COMPARED_COLUMNS = {
    table.name: [name for name in table.columns if name not in ("id", "steel_weakness")]
    for table in REFRESH_SOURCES
}
_SOURCE_BY_COLUMN = {
    column: table_name
    for table_name, columns in _COMPARED_COLUMNS.items()
    for column in columns
}


def source_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the ids that the three-way join would drop or fan out, with their row counts and the cause.

    ``problem`` is "null_id", "missing" (absent from a source), "conflict" (differing rows within a source) or
    "copies" (exact duplicates). Counting reads only the id columns; full rows are compared only for duplicate ids.
    """
    count_columns = ("base_rows", "battle_rows", "repro_rows")
    source_dfs = dict(
        zip(count_columns, read_refresh_sources(spark, source), strict=True)
    )
    min_rows = f"least({', '.join(count_columns)})"
    max_rows = f"greatest({', '.join(count_columns)})"
    invalid_ids = materialize_with_size(
        count_per_key(source_dfs, "id").where(
            f"id IS NULL OR {min_rows} = 0 OR {max_rows} > 1"
        )
    )

    duplicate_ids = invalid_ids.where(f"id IS NOT NULL AND {min_rows} > 0").select("id")
    duplicate_dfs = {
        name: lookup_join(df, duplicate_ids, ["id"], "semi")
        for name, df in source_dfs.items()
    }
    has_conflict = " OR ".join(f"{name}_varies" for name in count_columns)
    conflicts_df = one_row_per_key(duplicate_dfs, "id").selectExpr(
        "id", f"{has_conflict} AS conflicting"
    )
    return invalid_ids.rows.join(conflicts_df, "id", "left").selectExpr(
        "id",
        *count_columns,
        "if(id IS NULL, 0, try_multiply(try_multiply(base_rows, battle_rows), repro_rows)) AS joined_rows",
        f"""CASE WHEN id IS NULL THEN 'null_id' WHEN {min_rows} = 0 THEN 'missing'
            WHEN conflicting THEN 'conflict' ELSE 'copies' END AS problem""",
    )


def release_diff(spark: SparkSession, source: str) -> DataFrame:
    """Report what re-extracting the three sources from the wide table would add, remove or change, per source and id.

    A column has changed if its distinct values for an id differ. A single shuffle of all four tables handles ids
    with one row on each side; only duplicate ids need a value set comparison.
    """
    release_df = project(
        read_table(spark, source, CREATURES), ["id", *_SOURCE_BY_COLUMN]
    )
    source_dfs = {
        name: project(df, ["id", *columns])
        for (name, columns), df in zip(
            _COMPARED_COLUMNS.items(), read_refresh_sources(spark, source), strict=True
        )
    }
    tables = {"release": release_df, **source_dfs}
    diff_df = materialize(
        group_by_key(tables, "id")
        .agg(
            *(F.first(name, ignorenulls=True).alias(name) for name in tables),
            *(F.count(name).alias(f"{name}_rows") for name in tables),
        )
        .where("id IS NOT NULL")
        .selectExpr(
            "id", f"array({', '.join(map(_verdict_sql, source_dfs))}) AS verdicts"
        )
        .selectExpr("id", "inline(verdicts)")
        .where("change_kind != 'changed' OR changed_columns IS NOT NULL")
        .select("source_table", "id", "change_kind", "changed_columns")
    )
    duplicates_df = diff_df.where("change_kind = 'repeated'").select(
        "source_table", "id"
    )
    return diff_df.where("change_kind != 'repeated'").unionByName(
        _compare_value_sets(duplicates_df, release_df, source_dfs)
    )


def _verdict_sql(cut: str) -> str:
    diff_exprs = ", ".join(
        f"if(release.{name} <=> {cut}.{name}, NULL, '{name}')"
        for name in _COMPARED_COLUMNS[cut]
    )
    is_one_to_one = f"release_rows = 1 AND {cut}_rows = 1"
    return f"""struct(
        '{cut}' AS source_table,
        CASE WHEN {is_one_to_one} THEN 'changed'
            WHEN release_rows > 0 AND {cut}_rows > 0 THEN 'repeated'
            WHEN release_rows > 0 THEN 'added'
            WHEN {cut}_rows > 0 THEN 'removed' END AS change_kind,
        if({is_one_to_one}, nullif(concat_ws(',', {diff_exprs}), ''), NULL) AS changed_columns)"""


def _compare_value_sets(
    duplicates_df: DataFrame, release_df: DataFrame, source_dfs: dict[str, DataFrame]
) -> DataFrame:
    """Return a "changed" row for each duplicate (source_table, id) key with a value present on only one side."""
    ids = materialize_with_size(duplicates_df.select("id").distinct())
    sides = [(release_df, True), *((df, False) for df in source_dfs.values())]
    unpivoted_df = stack(
        _unpivot_values(lookup_join(df, ids, ["id"], "semi"), is_new)
        for df, is_new in sides
    )
    names_expr = f"transform(sort_array(collect_set(place)), place -> {sql_array(_SOURCE_BY_COLUMN)}[place])"
    return (
        unpivoted_df.groupBy("id", "place", "value")
        .agg((F.min("is_new") == F.max("is_new")).alias("one_sided"))
        .where("one_sided")
        .groupBy(
            F.expr(f"{sql_array(_SOURCE_BY_COLUMN.values())}[place] AS source_table"),
            "id",
        )
        .agg(
            F.lit("changed").alias("change_kind"),
            F.expr(f"array_join({names_expr}, ',') AS changed_columns"),
        )
        .join(duplicates_df, ["source_table", "id"], "semi")
    )


def _unpivot_values(df: DataFrame, is_new: bool) -> DataFrame:
    """Unpivot to one row per value, cast to string. Adding zero to doubles normalizes -0.0 to 0.0."""
    stack_args = [
        (
            f"{index}, string({name} + 0D)"
            if CREATURES.types[name] == DoubleType()
            else f"{index}, string({name})"
        )
        for index, name in enumerate(_SOURCE_BY_COLUMN)
        if name in df.columns
    ]
    return df.selectExpr(
        "id",
        f"{is_new} AS is_new",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, value)",
    )
