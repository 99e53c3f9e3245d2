import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from bestiary.llm.fm_index import FMIndex, WaveletTree
from bestiary.llm.substring_dedup import find_matching_intervals

SHARDS = st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 2, 2, 5]), max_size=200).map(
    lambda symbols: [*symbols, 0]
)


def find_occurrences(text: list[int], pattern: list[int]) -> list[int]:
    return [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


@given(SHARDS, st.integers(0, 5))
@settings(deadline=None)
def test_wavelet_tree_rank_matches_brute_force(text, symbol):
    positions = np.arange(len(text) + 1)
    ranks = WaveletTree(np.array(text), 5).sorted_rank(
        positions, np.full(len(positions), symbol)
    )
    assert ranks.tolist() == [
        sum(other < symbol for other in text) + text[:position].count(symbol)
        for position in positions
    ]


@given(
    SHARDS,
    st.lists(st.sampled_from([1, 2, 5]), min_size=1, max_size=5),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_locates_all_pattern_occurrences(text, pattern, sample_interval):
    index = FMIndex(np.array(text), 5, sample_interval)
    starts, row_ranges = index.search_backward(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    assert sorted(index.locate(row_ranges[:, starts == 0])) == find_occurrences(
        text, pattern
    )


@given(SHARDS, st.integers(1, 8))
@settings(deadline=None, max_examples=300)
def test_matching_intervals_exactly_cover_repeated_windows(text, window_size):
    shard = np.array(text)
    doc_ends = np.flatnonzero(shard == 0)
    doc_starts = np.append(0, doc_ends[:-1] + 1)
    _, starts, ends = find_matching_intervals(
        FMIndex(shard, 5),
        shard,
        doc_starts,
        doc_ends,
        np.full(len(doc_ends), 2),
        window_size,
    )
    windows = {start: text[start : start + window_size] for start in range(len(text))}
    repeated_starts = [
        start
        for start, window in windows.items()
        if 0 not in window and len(find_occurrences(text, window)) > 1
    ]
    covered_positions = {
        position
        for start, end in zip(starts, ends, strict=True)
        for position in range(start, end)
    }
    assert covered_positions == {
        start + offset for start in repeated_starts for offset in range(window_size)
    }
