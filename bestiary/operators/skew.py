"""Hot key detection and salting for skewed data.

For each hot key, the table with the most rows for that key distributes them across several salts, and the other
tables replicate theirs for every salt. Joining on key and salt still produces each row combination exactly once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.sql import sql_identifiers
from bestiary.operators.shape import stack
from bestiary.session import get_hot_key_threshold, get_shuffle_partitions

SALT = "_salt"

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKey:
    """A skewed key's hash, its salt count, and the index of the joined table with the most rows for it."""

    key_hash: int
    salts: int
    largest_table: int


def max_hot_keys(spark: SparkSession) -> int:
    """Return the maximum number of keys that can each account for a quarter of an average partition's rows."""
    return 4 * get_shuffle_partitions(spark)


def find_hot_keys(tables: Sequence[DataFrame], keys: Sequence[str]) -> list[HotKey]:
    """Find the keys that produce too many joined rows for a single task.

    A hot key exceeds the session's threshold and makes up a significant share of an average partition. Candidates
    are found by sampling. Sampling errors would multiply in a join, so join candidates are then counted exactly.
    Detection only affects partitioning; false positives and false negatives don't change the result.
    """
    spark = tables[0].sparkSession
    sides = range(len(tables))
    threshold = get_hot_key_threshold(spark)
    max_keys = max_hot_keys(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    hash_dfs = [
        tables[side].selectExpr(f"{_hash_sql(keys)} AS key_hash", f"{side} AS side")
        for side in sides
    ]
    # The first sampled row only shows that the key exists; each additional one represents 1 / fraction rows.
    size_exprs = [
        f"(1 + greatest(count_if(side = {side}) - 1, 0) / {fraction}D)"
        for side in sides
    ]
    candidates = dict(
        stack(hash_dfs[side].sample(fraction, seed=side) for side in sides)
        .rollup("key_hash")
        .agg(
            F.expr(f"array({', '.join(size_exprs)}) AS sizes"),
            F.expr(f"{' * '.join(size_exprs)} AS joined"),
        )
        .where(F.pow(F.array_max("sizes"), len(tables)) > threshold)
        .orderBy(F.desc("joined"))
        .drop("joined")
        .take(max_keys + 1)
    )
    total_rows = sum(candidates.pop(None, []))
    if candidates and len(tables) > 1 and fraction < 1:
        grouped = (
            stack(hash_dfs)
            .where(f"key_hash IN ({', '.join(map(str, candidates))})")
            .groupBy("key_hash")
        )
        exact_counts = [
            F.greatest(F.count_if(F.col("side") == side), F.lit(1)) for side in sides
        ]
        candidates = dict(grouped.agg(F.array(*exact_counts)).collect())
    return [
        HotKey(
            key_hash,
            min(math.ceil(math.prod(sizes) / threshold), max_keys),
            sizes.index(max(sizes)),
        )
        for key_hash, sizes in sorted(candidates.items())
        if math.prod(sizes) > max(threshold, total_rows / max_keys)
    ]


def is_hot_sql(keys: Sequence[str], hot_keys: Sequence[HotKey]) -> str:
    return (
        f"{_hash_sql(keys)} IN ({', '.join(f'{key.key_hash}L' for key in hot_keys)})"
        if hot_keys
        else "false"
    )


def hot_keys_sql(hot_keys: Sequence[HotKey]) -> str:
    """Build a query that returns the hot keys as rows of ``_key_hash``, ``_salts`` and ``_largest_table``."""
    rows = ", ".join(
        f"({key.key_hash}L, {key.salts}, {key.largest_table})"
        for key in [HotKey(0, 0, 0), *hot_keys]
    )
    return f"SELECT * FROM VALUES {rows} AS hot (_key_hash, _salts, _largest_table) WHERE _salts > 0"


def with_salt(
    df: DataFrame, keys: Sequence[str], hot_keys: Sequence[HotKey], side: int
) -> DataFrame:
    """Add the ``SALT`` column to the join input at index ``side``. Keys that aren't hot get salt 0.

    Each task assigns salts to a hot key's rows round-robin, which also spreads exact duplicates. Rows are first
    sorted by a hash of their values, so a retried task assigns the same salts even if its input order differs.
    """
    hot_keys_df = df.sparkSession.sql(hot_keys_sql(hot_keys))
    joined_df = df.join(
        F.broadcast(hot_keys_df), F.expr(f"{_hash_sql(keys)} = _key_hash"), "left"
    )
    salt_sql = "0"
    skewed_sides = {key.largest_table for key in hot_keys}
    if side in skewed_sides:
        # Hashing the columns directly would skip nulls, causing distinct rows to collide.
        row_hash = F.expr(
            f"if(_largest_table = {side}, xxhash64(to_json(struct({sql_identifiers(df.columns)}))), NULL)"
        )
        joined_df = (
            joined_df.withColumn("_turn", row_hash)
            .sortWithinPartitions("_turn")
            .drop("_turn")
        )
        row_index_sql = "monotonically_increasing_id() + spark_partition_id()"
        salt_sql = f"if(_largest_table = {side}, int(({row_index_sql}) % _salts), 0)"
    salted_df = joined_df.selectExpr("*", f"{salt_sql} AS {SALT}")
    if skewed_sides != {side}:
        salts = F.expr(
            f"if(_largest_table != {side}, sequence(0, _salts - 1), array({SALT}))"
        )
        salted_df = salted_df.withColumn(SALT, F.explode(salts))
    return salted_df.drop(*hot_keys_df.columns)


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({sql_identifiers(columns)})"
