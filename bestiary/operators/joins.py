"""Skew-aware equi-joins that salt hot keys and fall back to plain joins when there are none."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.sql import sql_name, sql_identifiers
from bestiary.operators.materialize import Measured, materialize, materialize_with_size
from bestiary.operators.shape import rename, require_columns
from bestiary.operators.skew import SALT, find_hot_keys, with_salt
from bestiary.schemas import SchemaError
from bestiary.session import get_broadcast_threshold, get_shuffle_partitions

_KEY_RANGES = 16
# Measured size of a row holding one bitmap word and its index.
_BITMAP_ROW_BYTES = 36


def join_on_key(tables: Sequence[DataFrame], key: str = "id") -> DataFrame:
    """Inner-join tables whose only common column is ``key``, shuffling each once.

    Null keys never match, and duplicate keys produce every combination. Filter and project the tables first.

    Always uses a sort-merge join, which can spill to disk. Spark greatly underestimates narrow projections of
    compressed files, and would otherwise broadcast millions of keys as a hash table that every task holds.
    """
    for table in tables:
        require_columns(table, [key])
    column_counts = Counter(
        name.lower() for table in tables for name in table.columns if name != key
    )
    if duplicate_columns := [
        name for name, count in column_counts.items() if count > 1
    ]:
        raise SchemaError(
            f"the tables share columns other than {key}: {duplicate_columns}"
        )
    _require_equal_types(tables, [key])

    sides, keys = [table.where(f"{sql_name(key)} IS NOT NULL") for table in tables], [
        key
    ]
    if hot_keys := find_hot_keys(sides, keys):
        # Spark plans by input bytes, but a hot key can have a small input and a huge output. By default it
        # might broadcast those rows or coalesce their partitions, putting them back in a single task.
        num_partitions, keys = get_shuffle_partitions(sides[0].sparkSession), [
            key,
            SALT,
        ]
        salted = (with_salt(df, [key], hot_keys, side) for side, df in enumerate(sides))
        sides = [df.repartition(num_partitions, *keys) for df in salted]
    return reduce(lambda left, right: left.join(right.hint("merge"), keys), sides).drop(
        SALT
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame | Measured, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with few rows per key, using null-safe equality.

    The lookup is measured, and broadcast if it fits the session's threshold; otherwise both sides are
    shuffled with the hot keys of ``df`` salted. ``how`` is "inner", "left", "semi" or "anti".
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    lookup = lookup if isinstance(lookup, Measured) else materialize_with_size(lookup)
    _require_equal_types([df, lookup.rows], keys)
    if lookup.is_small:
        return null_safe_join(df, F.broadcast(lookup.rows), keys, how)
    left, right = df, lookup.rows
    if hot_keys := find_hot_keys([df], keys):
        left = with_salt(left, keys, hot_keys, 0)
        right = with_salt(right, keys, hot_keys, 1)
        keys = [*keys, SALT]
    return null_safe_join(left, right.hint("merge"), keys, how).drop(SALT)


def join_with_counts(
    df: DataFrame, key_counts: Measured, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Run an inner ``lookup_join`` to ``key_counts``, dropping ``count_col`` (each key's row count in ``df``).

    If ``key_counts`` is too large to broadcast in full, as many of its most frequent keys as fit are broadcast.
    ``df`` is then read twice, but only rows with the rarer keys are shuffled.
    """
    lookup = replace(key_counts, rows=key_counts.rows.drop(count_col))
    if lookup.is_small or not (max_broadcast_rows := lookup.broadcast_rows):
        return lookup_join(df, lookup, keys)
    counts_df = materialize(key_counts.rows)
    num_frequent = 0
    is_frequent = F.lit(False)
    # Safe to collect: n rows have at most sqrt(2n) distinct key frequencies.
    for frequency, num_keys in sorted(
        counts_df.groupBy(count_col).count().collect(), reverse=True
    ):
        if num_frequent + num_keys > max_broadcast_rows:
            break
        num_frequent = num_frequent + num_keys
        is_frequent = F.col(count_col) >= frequency
    rare = replace(
        lookup,
        rows=counts_df.where(~is_frequent).drop(count_col),
        count=lookup.count - num_frequent,
    )
    if not num_frequent:
        return lookup_join(df, rare, keys)
    frequent = replace(
        lookup, rows=counts_df.where(is_frequent).drop(count_col), count=num_frequent
    )
    unmatched_df = lookup_join(df, frequent, keys, "anti")
    return lookup_join(df, frequent, keys).unionByName(
        lookup_join(unmatched_df, rare, keys)
    )


def bloom_prefilter(df: DataFrame, lookup: Measured, keys: Sequence[str]) -> DataFrame:
    """Filter ``df`` with a Bloom filter of the keys in ``lookup`` to reduce the shuffle of a selective join.

    The keys are hashed into a bitmap that fits the broadcast threshold. False positives increase as it fills, so
    the join is still required. If ``lookup`` itself can be broadcast, ``df`` is returned unfiltered.
    """
    _require_equal_types([df, lookup.rows], keys)
    num_words = get_broadcast_threshold(df.sparkSession) // _BITMAP_ROW_BYTES
    if lookup.is_small or num_words < 1:
        return df
    key_hash = f"xxhash64({sql_identifiers(keys)})"
    word = f"pmod(shiftright({key_hash}, 6), {num_words})"
    bit = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = materialize(
        lookup.rows.groupBy(F.expr(word).alias("_word")).agg(
            F.expr(f"bit_or({bit}) AS _bits")
        )
    )
    return df.join(
        F.broadcast(bitmap), F.expr(f"{word} = _word AND (_bits & {bit}) != 0"), "semi"
    )


def filter_by_keys(df: DataFrame, keys: Measured, key: str) -> DataFrame:
    """Return the rows of ``df`` whose integer ``key`` is in ``keys``, which must be distinct and non-null.

    The keys are also pushed down to the scan as a few range predicates, so files and pages sorted by key are
    skipped if they contain none of them.
    """
    if not keys.count:
        return df.where("false")
    if keys.is_small:
        values = np.sort(keys.rows.toArrow()[key].to_numpy())
        gap_indices = np.sort(
            np.argsort(np.diff(values.view(np.uint64)))[1 - _KEY_RANGES :]
        )
        ranges = zip(
            values[[0, *gap_indices + 1]], values[[*gap_indices, -1]], strict=True
        )
    else:
        ranges = keys.rows.agg(F.min(key), F.max(key)).collect()
    predicate = " OR ".join(
        f"{sql_name(key)} >= {low}L AND {sql_name(key)} <= {high}L"
        for low, high in ranges
    )
    return lookup_join(df.where(predicate), keys, [key], "semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left copy of each join key."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"{sql_name(key)} <=> {sql_name(alias)}"
            for key, alias in right_aliases.items()
        )
    )
    return left.join(rename(right, right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_group_size(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add each row's group size as ``output_col``, without shuffling a whole group into one task."""
    return lookup_join(df, df.groupBy(*keys).agg(F.count("*").alias(output_col)), keys)


def _require_equal_types(tables: Sequence[DataFrame], keys: Sequence[str]) -> None:
    """Raise if the join key types differ, since hot keys are identified by a type-dependent hash."""
    if (
        len(
            {
                tuple(table.schema[key].dataType.simpleString() for key in keys)
                for table in tables
            }
        )
        > 1
    ):
        raise SchemaError(f"the tables differ in the types of {list(keys)}")
