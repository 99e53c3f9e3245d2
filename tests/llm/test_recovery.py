"""Test that operators that assign row IDs return the same results when failed tasks are retried with reordered input."""

import numpy as np

from bestiary.llm.near_duplicates import group_near_duplicates
from bestiary.llm.packing import pack_pieces
from bestiary.llm.top_k import top_k
from tests.faults import inject_task_failures
from tests.llm import test_near_duplicates, test_top_k
from tests.llm.corpus import make_documents_df, mutate_text, sort_rows, generate_text
from tests.llm.test_packing import validate_and_count_sequences


def test_near_duplicate_grouping_tolerates_task_failures(spark):
    rows = [
        (seed, mutate_text(generate_text(seed % 8, 120), seed, seed % 5))
        for seed in range(40)
    ]
    result_df = group_near_duplicates(
        inject_task_failures(make_documents_df(spark, rows))
    )
    assert sort_rows(
        result_df.collect()
    ) == test_near_duplicates.brute_force_near_duplicates(rows)


def test_each_piece_is_packed_exactly_once_despite_task_failures(spark):
    lengths_df = spark.range(400, numPartitions=4).selectExpr(
        "id", "1 + id * 7 % 60 AS length"
    )
    pieces = pack_pieces(
        inject_task_failures(lengths_df), 100, pieces_per_partition=200
    ).pieces.collect()
    assert sorted(piece.id for piece in pieces) == list(range(400))
    assert (
        validate_and_count_sequences(pieces, 100)
        < sum(piece.length for piece in pieces) / 100 + 4
    )


def test_top_k_tolerates_task_failures(spark):
    rows = list(enumerate(np.random.default_rng(0).integers(-9, 9, (100, 8)).tolist()))
    vectors_df = inject_task_failures(
        test_top_k.vectors(spark, rows).select("vec_id", "vector").repartition(3)
    )
    result_df = top_k(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 3, block_components=300
    )
    assert sort_rows(result_df.collect()) == test_top_k.brute_force_top_k(
        rows[::10], rows, 3, "inner_product"
    )
