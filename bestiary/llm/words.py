"""Tokenization and word hashing for batches of texts, operating on their UTF-8 bytes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from bestiary.llm.ragged import (
    as_binary,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
)

# Inclusive ranges of byte values that delimit words.
Separators = tuple[tuple[int, int], ...]
WHITE_SPACE = ((0x09, 0x0D), (0x20, 0x20))
NOT_ALPHANUMERIC = ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
LINE_ENDS = ((0x0A, 0x0A), (0x0D, 0x0D))

_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_MAX_SHORT_WORD_BYTES = 32
# The constants of the SplitMix64 generator.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class WordBatch:
    """A tokenized batch of texts, with words indexed across the whole batch. A null text has no words.

    Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``. Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        separators: Separators = WHITE_SPACE,
        lower_case: bool = False,
    ) -> None:
        """Tokenize ``texts``. ``lower_case`` only affects ASCII A-Z, so byte offsets are preserved."""
        data, self.text_offsets = from_binary(texts)
        self.data = (
            data + (_in_byte_range(data, 0x41, 0x5A).view(np.uint8) << 5)
            if lower_case
            else data
        )
        self._inside = ~np.logical_or.reduce(
            [_in_byte_range(data, *bounds) for bounds in separators]
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.BinaryArray:
        return as_binary(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which depends only on the word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.view(np.uint64) * _STEP
            ^ uint64_view[self.starts] & _LOW_BYTES[lengths.clip(max=8)]
        )
        for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
            pending = np.flatnonzero(lengths > offset)
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTES[(lengths[pending] - offset).clip(max=8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
        long_words = np.flatnonzero(lengths > _MAX_SHORT_WORD_BYTES)
        view = memoryview(padded)
        spans = zip(
            self.starts[long_words].tolist(),
            self.ends[long_words].tolist(),
            strict=True,
        )
        hashes[long_words] = np.array(
            [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word window within a text, and the per-text window offsets."""
        counts = (self.counts - width + 1).clip(min=0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ values >> 30
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` consecutive values."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        combined *= _STEP
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def _in_byte_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low
