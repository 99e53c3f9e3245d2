"""Data quality checks on the weakness columns, and a repair for the column mislabelled in older extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.sql import sql_array, sql_identifiers
from bestiary.operators.joins import lookup_join, null_safe_join
from bestiary.operators.keys import count_per_key
from bestiary.operators.materialize import materialize, materialize_with_size
from bestiary.operators.shape import create_literal_df
from bestiary.paths import output_folder
from bestiary.schemas import (
    BATTLE,
    BATTLE_WEAKNESSES,
    CREATURES,
    FULL_BATTLE,
    WEAKNESSES,
    SchemaError,
)
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import conform, read_table

_TYPE_PAIR = ("type_1", "type_2")
# An id with more rows than this across both tables is a hot key. Other ids produce at most four pairs per row.
_MAX_PAIRWISE_ROWS = 16


def mislabelled_column_scan(spark: SparkSession, source: str) -> DataFrame:
    """For each weakness column of the battle table, find the best-matching column of the wide table.

    Matches are counted over all pairs of rows that share an id. For hot keys, the pairs are never generated.
    """
    battle_df = read_table(spark, source, BATTLE)
    wide_df = read_table(spark, source, CREATURES)
    # Weaknesses are determined by the types, so there are few distinct pairs of column masks.
    mask_counts = (
        _count_value_matches(battle_df, wide_df)
        .groupBy("cut_columns", "wide_columns")
        .agg(F.sum("pairs").alias("pairs"))
    )
    zero_count_df = create_literal_df(
        spark, [(0, 0, 0)], "cut_columns int, wide_columns int, pairs bigint"
    )
    matches_sql = ", ".join(
        f"'{name}', sum(pairs * getbit(wide_columns, {bit}))"
        for bit, name in enumerate(WEAKNESSES)
    )
    sort_key_sql = "struct(-matches[name], name != column_name, name AS name)"
    return (
        mask_counts.unionByName(zero_count_df)
        .selectExpr(
            "*", f"posexplode({sql_array(BATTLE_WEAKNESSES)}) AS (bit, column_name)"
        )
        .where("cut_columns = 0 OR getbit(cut_columns, bit) = 1")
        .groupBy("column_name")
        .agg(
            F.expr("sum(pairs) FILTER (WHERE cut_columns = 0) AS pairs"),
            F.expr(f"map({matches_sql}) AS matches"),
        )
        .selectExpr(
            "*",
            f"array_min(transform(map_keys(matches), name -> {sort_key_sql})).name AS best_source",
        )
        .selectExpr(
            "column_name",
            "pairs",
            "matches[column_name] AS own_matches",
            "best_source",
            "matches[best_source] AS best_matches",
            "best_source != column_name AS mislabelled",
        )
    )


def weakness_consistency_check(spark: SparkSession, source: str) -> DataFrame:
    """Flag each weakness value that differs from the mode for creatures with the same type pair.

    Weaknesses are determined by the types, so such a value is probably a typo. Each is reported with the mode and
    its row count. Nulls, NaN and rows without a primary type are ignored.
    """
    creatures = read_table(spark, source, BATTLE).where("type_1 IS NOT NULL")
    observed_df = creatures.selectExpr(
        "id", *_TYPE_PAIR, f"array({sql_identifiers(BATTLE_WEAKNESSES)}) AS found"
    )
    return (
        lookup_join(
            observed_df,
            compute_group_modes(creatures, _TYPE_PAIR, BATTLE_WEAKNESSES),
            _TYPE_PAIR,
        )
        .where("found != usual.value")
        .selectExpr("*", "posexplode(found) AS (place, found_value)")
        .selectExpr(
            "id",
            *_TYPE_PAIR,
            f"{sql_array(BATTLE_WEAKNESSES)}[place] AS column_name",
            "found_value",
            "usual[place].value AS usual_value",
            "usual[place].holders AS usual_rows",
        )
        .where("found_value != usual_value AND NOT isnan(found_value)")
    )


def repair_battle_weaknesses(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Repair an older battle table extract whose steel_weakness holds the dark values, writing both columns.

    The missing steel value is imputed as the mode among the wide table's creatures with the same type pair,
    falling back to those with the same other 17 weaknesses. Joining on id would be wrong for creatures whose
    types have since changed, and would miss those that were removed.
    """
    battle_df = read_table(spark, source, BATTLE, keep_extra=True)
    if "dark_weakness" in battle_df.columns:
        raise SchemaError(
            f"{BATTLE.name} has a dark_weakness column, so it isn't one of the faulty cuts"
        )
    other_weaknesses = [name for name in WEAKNESSES if name != "steel_weakness"]
    release_df = read_table(spark, source, CREATURES).dropna(
        subset=["type_1", "steel_weakness"]
    )
    combination_counts = materialize(
        release_df.groupBy(*_TYPE_PAIR, *WEAKNESSES).count()
    )
    steel_mode = F.expr("min_by(steel_weakness, struct(-count, steel_weakness))")

    repaired_df = battle_df.withColumnRenamed("steel_weakness", "dark_weakness")
    for imputed_col, keys in {
        "_by_types": _TYPE_PAIR,
        "_by_weaknesses": other_weaknesses,
    }.items():
        counts = combination_counts.groupBy(*keys, "steel_weakness").agg(
            F.sum("count").alias("count")
        )
        repaired_df = lookup_join(
            repaired_df,
            counts.groupBy(*keys).agg(steel_mode.alias(imputed_col)),
            keys,
            "left",
        )
    repaired_df = repaired_df.selectExpr(
        "* EXCEPT (_by_types, _by_weaknesses)",
        "coalesce(_by_types, _by_weaknesses) AS steel_weakness",
    )
    table = VersionedTable(output_folder(spark, target) / BATTLE.name)
    written_df = table.replace(conform(repaired_df, FULL_BATTLE, keep_extra=True))
    return written_df.select("id", *_TYPE_PAIR, "dark_weakness", "steel_weakness")


def compute_group_modes(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's row count (``members``) and the mode of each double column (``usual``).

    Each mode has a ``value`` and its row count, ``holders``. Ties resolve to the lower value. Null and NaN are
    ignored, and a column with no other values has a null mode. Weaknesses are determined by the types, so
    pre-aggregating leaves few rows to unpivot.
    """
    return (
        df.groupBy(*group_cols, *columns)
        .count()
        .selectExpr(
            *group_cols,
            "count",
            f"posexplode(array({sql_identifiers(columns)})) AS (place, value)",
        )
        .groupBy(*group_cols, "place", F.expr("nanvl(value, NULL) AS value"))
        .agg(F.sum("count").alias("holders"))
        .groupBy(*group_cols, "place")
        .agg(
            F.expr(
                "min_by(struct(place, value, holders), struct(value IS NULL, -holders, value)) AS usual"
            ),
            F.sum("holders").alias("members"),
        )
        .groupBy(*group_cols)
        .agg(
            F.max("members").alias("members"),
            F.sort_array(F.collect_list("usual")).alias("usual"),
        )
    )


def _count_value_matches(battle_df: DataFrame, wide_df: DataFrame) -> DataFrame:
    """Return partial counts of row ``pairs`` that share a value, keyed by the bitmasks of the columns holding it.

    The bitmasks are ``cut_columns`` and ``wide_columns``. A plain join shuffles each row once, but is quadratic in
    the rows of a hot key. Counting by value generates no pairs, but shuffles each value of a row twice, so it is
    used only for hot keys, unless there are too many of them to broadcast.
    """
    id_counts = count_per_key({"cut_rows": battle_df, "wide_rows": wide_df}, "id")
    hot_ids = materialize_with_size(
        id_counts.where(
            f"id IS NOT NULL AND cut_rows + wide_rows > {_MAX_PAIRWISE_ROWS}"
        ).select("id")
    )
    if not hot_ids.count:
        return _count_matches_by_pair(battle_df, wide_df)
    if not hot_ids.is_small:
        return _count_matches_by_value(battle_df, wide_df)
    regular_dfs, hot_dfs = (
        [lookup_join(df, hot_ids, ["id"], how) for df in (battle_df, wide_df)]
        for how in ("anti", "semi")
    )
    return _count_matches_by_pair(*regular_dfs).unionByName(
        _count_matches_by_value(*hot_dfs)
    )


def _count_matches_by_pair(battle_df: DataFrame, wide_df: DataFrame) -> DataFrame:
    wide_cols = [f"wide_{name}" for name in WEAKNESSES]
    wide_df = wide_df.select("id", *WEAKNESSES).toDF("id", *wide_cols)
    pairs = battle_df.select("id", *BATTLE_WEAKNESSES).join(wide_df.hint("merge"), "id")
    return _explode_distinct_values(pairs, BATTLE_WEAKNESSES).selectExpr(
        f"{_bitmask_sql(BATTLE_WEAKNESSES)} AS cut_columns",
        f"{_bitmask_sql(wide_cols)} AS wide_columns",
        "1L AS pairs",
    )


def _count_matches_by_value(battle_df: DataFrame, wide_df: DataFrame) -> DataFrame:
    """Count matching pairs per id and value by multiplying the row counts of the two sides."""
    battle_df = _count_rows_by_mask(battle_df, BATTLE_WEAKNESSES, "cut")
    wide_df = _count_rows_by_mask(wide_df, WEAKNESSES, "wide")
    joined_df = null_safe_join(battle_df, wide_df.hint("merge"), ["id", "value"])
    return joined_df.selectExpr(
        "cut_columns", "wide_columns", "cut_rows * wide_rows AS pairs"
    )


def _count_rows_by_mask(
    df: DataFrame, columns: Sequence[str], prefix: str
) -> DataFrame:
    """Count rows by id, value and the bitmask of the columns that hold that value."""
    return (
        _explode_distinct_values(
            df.where("id IS NOT NULL").select("id", *columns), columns
        )
        .groupBy("id", "value", F.expr(f"{_bitmask_sql(columns)} AS {prefix}_columns"))
        .agg(F.count("*").alias(f"{prefix}_rows"))
    )


def _explode_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each row into one row per distinct ``value`` in its ``columns``, excluding NaN.

    Each row is also emitted once with a null value, which matches no column and provides the total pair count.
    """
    # Adding zero normalises -0.0 to 0.0.
    values_sql = (
        f"array_distinct(array(NULL, {', '.join(f'{name} + 0D' for name in columns)}))"
    )
    return df.selectExpr("*", f"explode({values_sql}) AS value").where(
        "NOT isnan(value)"
    )


def _bitmask_sql(columns: Sequence[str]) -> str:
    return " | ".join(
        f"if({name} = value, {1 << bit}, 0)" for bit, name in enumerate(columns)
    )
