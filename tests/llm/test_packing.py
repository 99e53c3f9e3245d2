import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bestiary.llm.packing import (
    assemble_sequences,
    best_fit,
    split_into_pieces,
    bin_count_lower_bound,
    pack_pieces,
)
from bestiary.operators.shape import create_literal_df
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_clashing_columns,
    with_edge_case_rows,
)
from tests.llm.test_token_counts import library_encoder

TOKENIZER = "word_bpe_49k.json"


def brute_force_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def validate_and_count_sequences(pieces, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@given(st.lists(st.integers(1, 21), min_size=1, max_size=8), st.integers(21, 24))
@settings(deadline=None, max_examples=300)
def test_lower_bound_is_between_volume_bound_and_optimum(lengths, capacity):
    assert (
        sum(lengths) / capacity
        <= bin_count_lower_bound(np.array(lengths), capacity)
        <= brute_force_min_bins(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert bin_count_lower_bound(np.array([34] * 30), 100) == 15
    assert bin_count_lower_bound(np.array([70] * 10 + [35] * 4), 100) == 12


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = best_fit([7, 5, 4, 1, 3], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 1, 0], [0, 0, 5, 9, 7])


def test_packed_sequences_preserve_all_tokens(spark):
    rows = with_edge_case_rows(
        [*(generate_text(seed, 3 * seed) for seed in range(40)), "a " * 63, "a " * 64]
    )
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows), "piece", "length", "ids", "offset"
    )
    pieces = pack_pieces(split_into_pieces(docs_df, TOKENIZER, 64), 64).pieces
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces).collect()
    }
    pieces = pieces.collect()
    actual = [
        (
            *row[:3],
            sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in pieces
    ]
    tokenized = [
        (doc_id, [*library_encoder(TOKENIZER)(text or ""), 0]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in tokenized
        for start in range(0, len(ids), 64)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert validate_and_count_sequences(pieces, 64) == len(sequences)


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = random.Random(0)
    lengths = [rng.randint(20, 70) for _ in range(3000)]
    lengths_df = with_clashing_columns(
        create_literal_df(spark, [(length,) for length in lengths], "length int"),
        "item",
        "offset",
    )
    packing = pack_pieces(lengths_df, 100, pieces_per_partition=60)
    initial_sequence_count = (
        packing.certificates.where("exchange = 0").groupBy().sum("sequences").first()[0]
    )
    pieces = packing.pieces.collect()
    assert sorted((piece.length, piece.item) for piece in pieces) == [
        (length, "extra") for length in sorted(lengths)
    ]
    assert (
        bin_count_lower_bound(np.array(lengths), 100)
        <= validate_and_count_sequences(pieces, 100)
        < initial_sequence_count
    )
    assert packing.certificates.where("sequences < lower_bound").isEmpty()


def test_optimal_partitions_are_not_repacked(spark):
    packing = pack_pieces(
        spark.range(600).selectExpr("51 AS length"), 100, pieces_per_partition=100
    )
    assert {
        (row.exchange, row.sequences - row.lower_bound)
        for row in packing.certificates.collect()
    } == {(0, 0)}


@pytest.mark.parametrize("length", ["NULL", "0", "101"])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql(f"SELECT int({length}) AS length"), 100)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            split_into_pieces(make_documents_df(spark, []), TOKENIZER)
        ).pieces.collect()
        == []
    )
