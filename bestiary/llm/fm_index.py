"""FM-index (Ferragina and Manzini, 2000) over one shard of texts, with searches vectorized across queries.

Symbols are positive integer word ids. Zero is a sentinel that matches cannot cross.
"""

import numpy as np

from bestiary.llm.ragged import lengths_to_offsets, concat_ranges, run_offsets


class RankBitVector:
    """Bit vector packed into 64-bit blocks, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        counts = lengths_to_offsets(np.bitwise_count(self._blocks))
        self._before = counts[:-1].astype(np.int32)
        self.zeros = len(bits) - int(counts[-1])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._blocks[indices >> 6] >> (indices & 63).view(np.uint64) & 1
        ).astype(bool)

    def ones_before(self, indices: np.ndarray) -> np.ndarray:
        block_indices = indices >> 6
        low_mask = (np.uint64(1) << (indices & 63).view(np.uint64)) - 1
        return self._before[block_indices] + np.bitwise_count(
            self._blocks[block_indices] & low_mask
        )


class WaveletTree:
    """Pointerless wavelet tree with one bit vector per level (Claude and Navarro's wavelet matrix).

    The levels stably sort the sequence, least significant bit first. Following a symbol's path therefore maps an
    index to the number of smaller symbols plus the symbol's rank at that index: one step of a backward search.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for level in range(alphabet_size.bit_length()):
            is_set = (symbols >> level & 1).astype(bool)
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, indices: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to each index for the given symbol, defaulting to the symbol at that index."""
        for level, bits in enumerate(self._levels):
            ranks = bits.ones_before(indices)
            is_set = bits[indices] if symbols is None else symbols >> level & 1
            indices = np.where(is_set, bits.zeros + ranks, indices - ranks)
        return indices


class FMIndex:
    """Counts and locates phrases using the Burrows-Wheeler transform, without storing the text or full suffix array."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, sample_stride: int | None = None
    ) -> None:
        """Index ``text``, which must end in a sentinel. ``locate`` requires ``sample_stride`` to be set."""
        text = text.astype(np.min_scalar_type(alphabet_size))
        suffixes = build_suffix_array(text)
        bwt = text[suffixes - 1]
        self._size = len(text)
        self._tree = WaveletTree(bwt, alphabet_size)
        if sample_stride:
            is_sampled = (suffixes % sample_stride == 0) | (bwt == 0)
            self._is_sampled = RankBitVector(is_sampled)
            self._samples = suffixes.compress(is_sampled).astype(np.int32)

    def search_backward(
        self,
        stream: np.ndarray,
        min_starts: np.ndarray,
        ends: np.ndarray,
        min_count: np.ndarray | int = 1,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest suffix of each ``stream[min_start:end]`` with at least ``min_count`` indexed occurrences.

        Returns the start offset of each match in the stream, and its suffix array range.
        """
        starts = ends.copy()
        min_count = np.broadcast_to(min_count, ends.shape)
        sa_ranges = np.repeat(np.array([[0], [self._size]]), len(ends), axis=1)
        active = np.flatnonzero(starts > min_starts)
        while len(active):
            next_ranges = self._tree.sorted_rank(
                sa_ranges.take(active, axis=1), stream[starts[active] - 1]
            )
            meets_min_count = next_ranges[1] - next_ranges[0] >= min_count[active]
            active = active[meets_min_count]
            sa_ranges[:, active] = next_ranges.compress(meets_min_count, axis=1)
            starts[active] -= 1
            active = active[starts[active] > min_starts[active]]
        return starts, sa_ranges

    def locate(self, sa_ranges: np.ndarray) -> np.ndarray:
        """Return the text positions of all suffixes in the ranges by LF-mapping back to a sampled position."""
        indices = concat_ranges(sa_ranges[0], sa_ranges[1] - sa_ranges[0])
        positions = np.empty_like(indices)
        pending = np.arange(len(indices))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[indices]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.ones_before(indices[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            indices = self._tree.sorted_rank(indices[~is_sampled])
            steps = steps + 1
        return positions


def add_sentinels(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a sentinel to each text and return the new sequence with each text's start offset."""
    return np.insert(symbols, offsets[1:], 0), offsets[:-1] + np.arange(
        len(offsets) - 1
    )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. Sentinels sort by position."""
    size = len(text)
    suffixes = np.argsort(text, kind="stable")
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = text[suffixes].astype(np.int64)
    prefix_length = 1
    num_sentinels = size - np.count_nonzero(text)
    keys[:num_sentinels] = np.arange(-num_sentinels, 0)
    while len(tied):
        runs = run_offsets(keys)
        lengths = np.diff(runs)
        ranks[suffixes[tied]] = np.repeat(tied[runs[:-1]], lengths)
        tied = tied.compress(np.repeat(lengths > 1, lengths))
        positions = suffixes[tied]
        keys = ranks[positions] * size + ranks[positions + prefix_length]
        order = np.argsort(keys)
        suffixes[tied], keys, prefix_length = (
            positions[order],
            keys[order],
            2 * prefix_length,
        )
    return suffixes
