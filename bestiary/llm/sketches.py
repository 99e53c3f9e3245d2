"""Shingle sets and bottom-k sketches (Broder, 1997) for the task-local steps of near-duplicate detection."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from bestiary.llm.ragged import (
    as_lists,
    from_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    as_struct,
    sorted_unique,
)
from bestiary.llm.words import WordBatch, sequence_hashes

_PADDING = np.iinfo(np.int64).max
_VALUE_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 8192


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``%.

    A sketch holds a set's ``sketch_size`` smallest hashes. The sketch filter is relaxed so that the false negative
    rate is below ``miss_rate`` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-6

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of values in a full union sketch that must be in both sets: a lower binomial quantile."""
        n, p = self.sketch_size, self.percent / 100
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        return max(1, int(np.searchsorted(np.cumsum(pmf), self.miss_rate)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
        words = WordBatch(texts, lower_case=True)
        sets = []
        shingles = sequence_hashes(words.hashes, self.shingle_words).view(np.int64)
        for start, count in zip(
            words.offsets.tolist(), words.counts.tolist(), strict=False
        ):
            if count >= self.shingle_words:
                sets.append(
                    sorted_unique(
                        shingles[start : start + count - self.shingle_words + 1]
                    )
                )
            else:
                sets.append(
                    sequence_hashes(
                        words.hashes[start : start + count], max(count, 1)
                    ).view(np.int64)
                )
        return sets

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's distinct shingle count, a 128-bit fingerprint of the full set, and its bottom-k sketch."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        bottom_k = np.concatenate([shingles[: self.sketch_size] for shingles in sets])
        return as_struct(
            n_shingles=sizes,
            fingerprint=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            ),
            sketch=as_lists(
                bottom_k, lengths_to_offsets(sizes.clip(max=self.sketch_size))
            ),
        )

    def plausible_pairs(self, sketches: pa.ListArray, labels: np.ndarray) -> np.ndarray:
        """Return a symmetric mask of the candidate pairs with different labels in a block of bounded size."""
        values, offsets = from_lists(sketches)
        sizes = np.diff(offsets)
        sketch_indices = offsets_to_parent_indices(offsets)
        min_overlap = self._needed(sizes)
        is_candidate = _count_overlaps(
            values, sketch_indices, len(labels)
        ) >= np.maximum.outer(min_overlap, min_overlap)
        is_candidate = np.triu(is_candidate & np.not_equal.outer(labels, labels))
        padded = np.full((len(labels), self.sketch_size), _PADDING)
        padded[sketch_indices, np.arange(len(values)) - offsets[sketch_indices]] = (
            values
        )
        pairs = np.argwhere(is_candidate)
        for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
            batch = pairs[start : start + _PAIR_BATCH_SIZE]
            is_candidate[tuple(batch.T)] = self._union_sketch_agrees(
                padded[batch].reshape(len(batch), -1)
            )
        return is_candidate | is_candidate.T

    def link(
        self, sets: list[np.ndarray], is_candidate: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Verify candidate pairs by exact Jaccard similarity, and assign each connected component its smallest label.

        Pairs that are already connected are skipped, so a block of near-duplicates costs one comparison per set.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = lengths_to_offsets(sizes)
        labels = labels.copy()
        shingles = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
        in_current_set = np.zeros(len(shingles), bool)
        for i in np.argsort(-is_candidate.sum(axis=1), kind="stable"):
            candidates = np.flatnonzero(is_candidate[i] & (labels != labels[i]))
            is_candidate[:, i] = False
            if not len(candidates):
                continue
            current_set = shingles[offsets[i] : offsets[i + 1]]
            in_current_set[current_set] = True
            is_shared = in_current_set[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_current_set[current_set] = False
            overlaps = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matched_labels = labels[
                [
                    i,
                    *candidates[
                        100 * overlaps
                        >= self.percent * (sizes[i] + sizes[candidates] - overlaps)
                    ],
                ]
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels

    def _union_sketch_agrees(self, sketch_pairs: np.ndarray) -> np.ndarray:
        """Check whether each pair shares enough of its combined bottom-k values, a uniform sample of the union."""
        merged = np.sort(sketch_pairs)
        is_valid = merged != _PADDING
        is_duplicate = np.zeros(merged.shape, bool)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_sample = is_valid & (
            np.cumsum(~is_duplicate, axis=1, dtype=np.int32) <= self.sketch_size
        )
        return (in_sample & is_duplicate).sum(axis=1) >= self._needed(
            (in_sample & ~is_duplicate).sum(axis=1)
        )

    def _needed(self, sample_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap per sample. A sample below ``sketch_size`` is the whole set and needs no margin."""
        return np.minimum(self.least_agreement, -(-self.percent * sample_sizes // 100))


def _count_overlaps(
    values: np.ndarray, sketch_indices: np.ndarray, num_sketches: int
) -> np.ndarray:
    """Count the hash values shared by each pair of sketches."""
    _, value_ids, frequencies = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[value_ids] > 1
    value_ids = (np.cumsum(frequencies > 1) - 1)[value_ids[is_shared]]
    sketch_indices = sketch_indices[is_shared]
    overlaps = np.zeros((num_sketches, num_sketches), np.float32)
    num_shared = int((frequencies > 1).sum())
    for start in range(0, num_shared, _VALUE_BATCH_SIZE):
        in_batch = (value_ids >= start) & (value_ids < start + _VALUE_BATCH_SIZE)
        incidence = np.zeros(
            (num_sketches, min(num_shared - start, _VALUE_BATCH_SIZE)), np.float32
        )
        incidence[sketch_indices[in_batch], value_ids[in_batch] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
