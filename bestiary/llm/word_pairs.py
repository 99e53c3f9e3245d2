"""Packed-row encoding of words and word pairs (bigrams).

One row per token would make a language model's shuffles several times larger than the corpus. Instead, each row
holds, as raw arrays, all the data that one task sends to one shuffle key. Pairs are hash-partitioned into *buckets*,
so a frequent context is spread over all of them. Words are hash-partitioned into *parts*.

Within a pair, a *common* word (one in a bounded, broadcast vocabulary) is stored as its word ID in ``codes``. Any
other word is stored as -1, with its 64-bit hash in the row's ``rare`` array.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from bestiary.llm.ragged import as_binary, from_binary, lengths_to_offsets, run_offsets
from bestiary.llm.words import WordBatch, mix64
from bestiary.operators.shape import stack

# End-of-text token, also used as the context of a text's first word.
END_TOKEN = 0
PAIRS_SCHEMA = "bucket long, codes binary, rare binary"


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's lowercased words followed by ``END_TOKEN``, and the per-text offsets."""
    words = WordBatch(texts, lower_case=True)
    return np.insert(
        words.hashes.view(np.int64), words.offsets[1:], END_TOKEN
    ), lengths_to_offsets(words.counts + 1)


def get_pairs_at(tokens: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
    """Return the (context, token) pair at each index. Index 0 uses the last text's ``END_TOKEN`` as its context."""
    return np.column_stack([tokens[token_indices - 1], tokens[token_indices]])


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    return mix64(
        np.roll(tokens.view(np.uint64), 1) * np.uint64(3) + tokens.view(np.uint64)
    )


def pair_keys(word_ids: np.ndarray) -> np.ndarray:
    return word_ids[:, 0].astype(np.int64) << 32 | word_ids[:, 1]


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition hashes into buckets, so pairs sorted by hash are also sorted by bucket."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def encode_tokens(
    tokens: np.ndarray, common_hashes: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Map each token to its word ID, or to -1 if it is not in the sorted ``common_hashes``."""
    encoded = pa.array(tokens).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    codes = np.empty(len(encoded.dictionary), np.int32)
    order = np.argsort(distinct)
    indices, is_common = lookup_sorted(common_hashes, distinct[order])
    codes[order] = np.where(is_common, word_ids[indices], -1)
    return codes[encoded.indices.to_numpy()]


def lookup_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's index in ``sorted_values``, which must be non-empty, and a mask of the queries found."""
    indices = np.searchsorted(sorted_values, queries).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == queries


def pack_pairs(
    tokens: np.ndarray,
    vocab: Broadcast,
    token_indices: np.ndarray,
    buckets: np.ndarray,
    **metrics
) -> dict:
    """Pack the pairs at ``token_indices`` into ``PAIRS_SCHEMA`` and ``metrics`` columns. Expects bucket order."""
    codes = get_pairs_at(encode_tokens(tokens, *vocab.value), token_indices)
    offsets = run_offsets(buckets)
    rare = np.flatnonzero(codes.ravel() < 0)
    return {
        "bucket": buckets[offsets[:-1]],
        "codes": as_binary(codes, offsets),
        "rare": as_binary(
            tokens[token_indices[rare >> 1] + (rare & 1) - 1],
            np.searchsorted(rare, 2 * offsets),
        ),
        **{name: as_binary(values, offsets) for name, values in metrics.items()},
    }


def unpack_pairs(
    table: pa.Table, common_count: int, rare_hashes: np.ndarray
) -> np.ndarray:
    """Decode packed rows into pairs of word IDs, numbering the sorted ``rare_hashes`` after the common words."""
    word_ids = unpack(table, "codes", np.int32).copy()
    word_ids[word_ids < 0] = common_count + np.searchsorted(
        rare_hashes, unpack(table, "rare")
    )
    return word_ids.reshape(-1, 2)


def pack(key_column: str, shuffle_keys: np.ndarray, **columns: np.ndarray) -> dict:
    """Pack ``columns`` into one row per shuffle key, preserving value order. The key is stored in ``key_column``."""
    order = np.argsort(shuffle_keys, kind="stable")
    offsets = run_offsets(shuffle_keys[order])
    packed = {
        name: as_binary(values.take(order, axis=0), offsets)
        for name, values in columns.items()
    }
    return {key_column: shuffle_keys[order[offsets[:-1]]], **packed}


def pack_single_row(values: np.ndarray) -> pa.BinaryArray:
    return as_binary(values, np.array([0, len(values)]))


def unpack(table: pa.Table, column: str, dtype: type = np.int64) -> np.ndarray:
    """Concatenate the packed values of ``column`` from all rows into one array."""
    return from_binary(table[column], dtype)[0]


def filter_not_null(table: pa.Table, column: str) -> pa.Table:
    return table.filter(pc.is_valid(table[column]))


def concat_with_null_fill(*tables: dict | pa.Table) -> pa.Table:
    """Concatenate tables with different schemas, filling missing columns with nulls."""
    return pa.concat_tables(map(pa.table, tables), promote_options="default")


def shuffle_and_apply(
    dfs: list[DataFrame],
    key_column: str,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Union ``dfs``, group by ``key_column`` and apply ``func`` to each group. Groups must be bounded in size."""
    return (
        stack(dfs).groupBy(key_column).applyInArrow(lambda group: func(group), schema)
    )


@contextmanager
def broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` and free its memory and files when the ``with`` block exits."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()
