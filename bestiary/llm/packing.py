"""Pack tokenized documents into training sequences using best-fit decreasing, with certified bin counts.

Pieces are hashed into partitions of bounded size. Each partition is packed and its bin count is compared with a lower
bound from dual-feasible functions: if they match, the packing is optimal. Partially filled sequences from partitions
with an optimality gap are pooled, repartitioned and repacked. These rounds shuffle only lengths, not token data.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.ragged import as_binary, lengths_to_offsets, concat_ranges, as_struct
from bestiary.llm.tasks import map_chunks
from bestiary.llm.vocabulary import load_vocabulary
from bestiary.operators.materialize import materialize_with_aggregates
from bestiary.operators.shape import stack

# Maximum number of steps to try for Fekete and Schepers' staircase functions.
_MAX_STEPS = 40
_REPACKED_SCHEMA = (
    "item long, length long, sequence_id long, offset long, is_open boolean, "
    "partition long, report struct<sequences: long, lower_bound: long, saved: long>"
)


@dataclass(frozen=True)
class PackingResult:
    """``pieces`` holds the input rows with their assigned ``sequence_id`` and their ``offset`` in that sequence.

    ``certificates`` has one row per ``partition`` and packing round (``exchange``, 0 for the initial round), with the
    number of ``sequences`` used and a ``lower_bound`` on that number for any packing of the partition's pieces.
    """

    pieces: DataFrame
    certificates: DataFrame


def split_into_pieces(
    docs: DataFrame, tokenizer: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, and the ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text gives one piece containing only ``end_id``.
    Duplicate rows each produce their own pieces, empty input gives empty output, and other columns are ignored.
    """
    vocabulary = load_vocabulary(tokenizer)

    def tokenize_and_split(chunk: pa.RecordBatch) -> dict:
        ids, offsets = vocabulary.encode(chunk["text"])
        doc_lengths = np.diff(offsets) + 1
        counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(chunk)), counts)
        piece_idx = concat_ranges(np.zeros_like(counts), counts)
        lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
        return {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": as_binary(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
            ),
        }

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return map_chunks(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pieces_per_partition: int = 20_000
) -> PackingResult:
    """Pack rows by ``length`` into sequences of at most ``capacity`` tokens using best-fit decreasing.

    Every row, including duplicates, is assigned exactly once, and offsets are contiguous from 0. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Equal lengths are packed in row
    order. Raises ValueError if a length is null or not between 1 and ``capacity``. Empty input gives empty output.
    Repacking continues while it reduces the sequence count, and a repacking that does not is discarded.
    """
    input_df = pieces.drop("sequence_id", "offset")
    length = F.col("length").cast("long")
    indexed, metrics = materialize_with_aggregates(
        input_df.select(
            F.monotonically_increasing_id().alias("item"),
            length,
            F.struct("*").alias("row"),
        ),
        open_pieces=F.count("*"),
        misfits=F.count_if(length.isNull() | ~length.between(1, capacity)),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length between 1 and {capacity}"
        )

    # Start each piece in its own sequence so the first round needs no special handling.
    pending = indexed.selectExpr(
        "item", "length", "item AS sequence_id", "0L AS offset"
    )
    finalized, certificates = [], []
    while True:
        iteration = len(finalized)
        num_partitions = max(
            1, math.ceil(metrics["open_pieces"] / pieces_per_partition)
        )
        partitioned = pending.withColumn(
            "partition",
            F.pmod(F.xxhash64("sequence_id", F.lit(iteration)), F.lit(num_partitions)),
        )
        packed, metrics = materialize_with_aggregates(
            partitioned.groupBy("partition").applyInArrow(
                lambda rows: _repack(rows, capacity), _REPACKED_SCHEMA
            ),
            open_pieces=F.count_if("is_open"),
            gaps=F.count_if(F.col("report.sequences") > F.col("report.lower_bound")),
            saved=F.sum("report.saved"),
        )
        finalized.append(packed.where("NOT is_open"))
        reports = packed.where("report IS NOT NULL")
        certificates.append(
            reports.select(F.lit(iteration).alias("exchange"), "partition", "report.*")
        )
        pending = packed.where("is_open").select(pending.columns)
        if metrics["gaps"] < 2 or not metrics["saved"]:
            break
    assignments = stack(
        df.select("item", "sequence_id", "offset") for df in [*finalized, pending]
    )
    assigned_pieces = indexed.join(assignments.hint("merge"), "item").select(
        "row.*", "sequence_id", "offset"
    )
    return PackingResult(assigned_pieces, stack(certificates).drop("saved"))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into concatenated ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    ids_expr = (
        "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids"
    )
    return grouped.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in the given order, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    bins, offsets = [], []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = 0
    for index, length in enumerate(lengths):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, index
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the bin count using the dual-feasible functions of Fekete and Schepers (2001).

    A dual-feasible function maps lengths to weights so that items that fit in a bin still fit. Each staircase function
    is composed with every threshold function, which ignores lengths below the threshold and counts lengths above
    ``capacity - threshold`` as a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    weightings = [sizes]
    for steps in range(1, _MAX_STEPS + 1):
        step, remainder = np.divmod(sizes * (steps + 1), capacity)
        weightings.append(step * np.where(remainder, steps + 1, steps))
    thresholds = np.arange(capacity // 2 + 1)
    full_bins = len(lengths) - lengths_to_offsets(counts)[capacity - thresholds + 1]
    lower_bound = 0
    for weights in weightings:
        prefix_sums = lengths_to_offsets(weights * counts)
        range_sums = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        lower_bound = max(
            lower_bound, int((full_bins - (-range_sums // weights[capacity])).max())
        )
    return lower_bound


def _repack(rows: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition, which must contain every piece of its sequences. The first output row holds its report."""
    rows = rows.sort_by([("length", "descending"), ("item", "ascending")])
    items, lengths, sequence_ids, offsets = (
        rows[name].to_numpy() for name in ("item", "length", "sequence_id", "offset")
    )
    bins, new_offsets = best_fit(lengths.tolist(), capacity)
    old_count = int((offsets == 0).sum())
    new_count = int((new_offsets == 0).sum())
    if new_count < old_count:
        sequence_ids, offsets = items[bins], new_offsets
    count = min(old_count, new_count)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    sequence_idx = np.unique(sequence_ids, return_inverse=True)[1]
    has_free_space = np.bincount(sequence_idx, lengths)[sequence_idx] < capacity
    report = as_struct(
        sequences=[count], lower_bound=[lower_bound], saved=[old_count - count]
    )
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "is_open": has_free_space & (count > lower_bound),
            "partition": rows["partition"],
            "report": pa.concat_arrays([report, pa.nulls(len(rows) - 1, report.type)]),
        }
    )
