from collections import Counter

import pytest

from bestiary.llm.substring_dedup import remove_repeated_spans
from bestiary.operators.materialize import materialize
from tests.comparison import largest_task_share
from tests.faults import inject_task_failures
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    sort_rows,
    generate_text,
    split_on_whitespace,
    with_clashing_columns,
    with_edge_case_rows,
)


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [tuple(split_on_whitespace(text)) for _, text in rows]
    ngram_counts = Counter(
        words[start : start + window]
        for words in tokenized
        for start in range(len(words) - window + 1)
    )
    results = []
    for (doc_id, _), words in zip(rows, tokenized, strict=True):
        duplicate_starts = [
            start
            for start in range(len(words))
            if ngram_counts[words[start : start + window]] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sort_rows(results)


def normalize_results(cleaned_rows) -> list[tuple]:
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.clean_text))
        for row in cleaned_rows
    )


def test_removes_all_occurrences_of_repeated_passage(any_spark):
    passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    intra_doc_passage = generate_text(3, 50)
    rows = with_edge_case_rows(
        [
            f"{generate_text(10, 20_000)} {passage}",
            "é " + passage.replace(" ", "\t\n") + f" {generate_text(11, 9)}",
            passage.upper(),
            f"{short_passage} one",
            f"{short_passage} two",
            f"{intra_doc_passage} between {intra_doc_passage}",
            "a b c " * 12,
            "d e f " * 13,
            "g " * 35,
            "h " * 36,
            *(mutate_text(generate_text(4, 300), seed, 3) for seed in range(5)),
        ]
    )
    cleaned_rows = remove_repeated_spans(
        with_clashing_columns(
            make_documents_df(any_spark, rows), "spans", "n_words", "anchor"
        )
    ).collect()
    assert normalize_results(cleaned_rows) == brute_force_substring_dedup(rows, 35)
    assert all(row.clean_text == row.text for row in cleaned_rows if not row.n_removed)
    assert {(row.key_id, row.anchor) for row in cleaned_rows} == {("extra", "extra")}


@pytest.mark.parametrize("limits", [{}, {"passages_per_anchor": 3, "shard_bytes": 300}])
def test_handles_hot_anchors_from_small_vocabulary(spark, limits):
    rows = list(
        enumerate(
            [
                *(generate_text(seed, 10 + seed, vocabulary=3) for seed in range(120)),
                generate_text(50, 60, 3),
            ]
        )
    )
    cleaned_df = remove_repeated_spans(
        make_documents_df(spark, rows), window=11, anchor_words=3, **limits
    )
    assert normalize_results(cleaned_df.collect()) == brute_force_substring_dedup(
        rows, 11
    )


def test_splits_hot_boilerplate_anchors_without_missing_duplicates(spark_at_scale):
    rows = [
        (
            seed,
            f"{generate_text(seed, 30)} {generate_text(-5, 30)} {generate_text(seed % 150, 30)}",
        )
        for seed in range(200)
    ]
    cleaned_df = remove_repeated_spans(
        make_documents_df(spark_at_scale, rows), passages_per_anchor=20
    )
    assert normalize_results(cleaned_df.collect()) == brute_force_substring_dedup(
        rows, 35
    )


def test_balances_skewed_duplicate_rows_and_tolerates_task_failures(spark_at_scale):
    rows = [
        (seed, generate_text(seed, 40)) if seed % 3 else (None, generate_text(0, 40))
        for seed in range(900)
    ]
    cleaned_df = materialize(
        remove_repeated_spans(
            inject_task_failures(make_documents_df(spark_at_scale, rows))
        )
    )
    assert normalize_results(cleaned_df.collect()) == brute_force_substring_dedup(
        rows, 35
    )
    assert largest_task_share(cleaned_df) < 0.25


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []
