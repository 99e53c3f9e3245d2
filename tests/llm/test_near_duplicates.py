import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bestiary.llm import near_duplicates
from bestiary.llm.components import connected_components
from bestiary.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from bestiary.llm.sketches import Similarity
from bestiary.operators.shape import create_literal_df
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    sort_rows,
    lowercase_ascii,
    generate_text,
    split_on_whitespace,
    with_clashing_columns,
    with_edge_case_rows,
)


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    tokenized = [tuple(split_on_whitespace(lowercase_ascii(text))) for _, text in rows]
    shingle_sets = [
        {words[start : start + 5] for start in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized
    ]
    groups = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    members = list(
        zip((doc_id for doc_id, _ in rows), groups, shingle_sets, strict=True)
    )
    min_ids = {
        label: min(
            (i for i, group, _ in members if group == label and i is not None),
            default=None,
        )
        for label in groups
    }
    return sort_rows(
        (i, len(shingles), min_ids[group], i == min_ids[group])
        for i, group, shingles in members
    )


def test_groups_match_brute_force(any_spark):
    words = generate_text(1, 400).split()
    rows = with_edge_case_rows(
        [
            *(" ".join(generate_text(2, 104).split()[:length]) for length in (104, 79)),
            *(" ".join(generate_text(3, 104).split()[:length]) for length in (104, 78)),
            *(" ".join(words[start : start + 100]) for start in range(0, 300, 10)),
            generate_text(4, 20_000),
            mutate_text(generate_text(4, 20_000), 1, 100).upper(),
            "A b\tc",
            "a B c ",
            "a b",
            "a b c d e f g",
            "a b c d e f g h",
            "again " * 9,
            "",
        ]
    )
    docs_df = with_clashing_columns(
        make_documents_df(any_spark, rows),
        "node",
        "label",
        "sketch",
        "kept",
        "component_id",
    )
    assert sort_rows(
        group_near_duplicates(docs_df).collect()
    ) == brute_force_near_duplicates(rows)


def test_finds_all_edges_when_candidates_span_many_blocks(spark_at_scale):
    """Cover near-duplicates around the similarity threshold and texts dominated by shared boilerplate."""
    mutated_texts = [
        mutate_text(generate_text(1, 150), seed, 1 + seed % 6) for seed in range(150)
    ]
    boilerplate_texts = [
        f"{generate_text(2, 80)} {generate_text(1000 + seed, 8 + seed % 40)}"
        for seed in range(150)
    ]
    rows = list(enumerate([*mutated_texts, *boilerplate_texts, *mutated_texts[:20]]))
    result_df = group_near_duplicates(
        make_documents_df(spark_at_scale, rows), block_shingles=16 * 1024
    )
    assert sort_rows(result_df.collect()) == brute_force_near_duplicates(rows)


def test_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    tile_row_counts = []
    original_links = near_duplicates._links

    def links_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    rows = [(seed, mutate_text(generate_text(1, 200), seed, 1)) for seed in range(2000)]
    result_df = group_near_duplicates(
        make_documents_df(spark, rows), block_shingles=32 * 1024
    )
    assert {row.component_id for row in result_df.collect()} == {0}
    assert sum(tile_row_counts) <= 3 * len(rows)


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    texts = [
        " ".join(generate_text(seed, 1004).split()[:length])
        for seed in range(200)
        for length in (1004, 754, 104)
    ]
    similarity = Similarity()
    candidate_mask = similarity.plausible_pairs(
        similarity.sketch(pa.array(texts)).field("sketch"), np.arange(len(texts))
    )
    assert np.argwhere(np.triu(candidate_mask)).tolist() == [
        [i, i + 1] for i in range(0, len(texts), 3)
    ]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (2, text),
        (1, mutate_text(text, 1, 1)),
        (1, mutate_text(text, 1, 1)),
        (3, None),
        (4, None),
        (None, text),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows), "kept", "copy")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.kept) for row in deduped_df.collect()) == [
        (1, "extra"),
        (3, "extra"),
        (4, "extra"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    assert sort_rows(
        group_near_duplicates(make_documents_df(spark, rows)).collect()
    ) == brute_force_near_duplicates(rows)


def test_connected_components_on_long_chain_star_and_cycle(spark):
    cycle = random.Random(0).sample(range(5000, 6000), 30)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(2000, n) for n in range(1000, 1500)]
        + [(7000, 7000)]
    )
    edges += zip(cycle, [*cycle[1:], cycle[0]], strict=True)
    labels_df = connected_components(
        create_literal_df(spark, edges, "a long, b long")
    ).rows
    components = labels_df.groupBy("label").agg({"node": "collect_list"}).collect()
    expected = [list(range(301)), [*range(1000, 1500), 2000], sorted(cycle), [7000]]
    assert sorted(sorted(nodes) for _, nodes in components) == expected
