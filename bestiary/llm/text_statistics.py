"""Document-level text quality features for any language with whitespace-delimited words."""

import numpy as np
import pyarrow as pa

from bestiary.llm.ragged import offsets_to_parent_indices, run_offsets
from bestiary.llm.words import LINE_ENDS, WordBatch, sequence_hashes

_BYTE_CLASSES = {
    "symbols": bytes(range(256)),
    "non_ascii": bytes(range(0x80, 0x100)),
    "lower_case": b"abcdefghijklmnopqrstuvwxyz",
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "spaces": b" \t\v\f",
    "line_ends": b"\n\r",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
}
_CLASS_OF_BYTE = np.array(
    [
        max(
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        )
        for byte in range(256)
    ],
    np.uint8,
)

STATISTICS = (
    *_BYTE_CLASSES,
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
    "commonest_trigram",
    "repeated_lines",
    "commonest_line",
    "unfinished_lines",
    "words",
    "word_length",
    "words_per_line",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, with all zeros for null or empty texts.

    Ratios are square-root transformed and sizes are log-transformed, so distances between rows are meaningful.
    """
    words = WordBatch(texts)
    lines = WordBatch(texts, LINE_ENDS)
    bin_indices = (
        offsets_to_parent_indices(words.text_offsets) * len(_BYTE_CLASSES)
        + _CLASS_OF_BYTE[words.data]
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(texts) * len(_BYTE_CLASSES)
    ).reshape(len(texts), -1)
    trigram_starts, trigram_offsets = words.window_starts(3)
    ratios = [
        *(class_counts.T / np.diff(words.text_offsets).clip(min=1)),
        *_repetition_ratios(words.hashes, words.offsets),
        *_repetition_ratios(
            sequence_hashes(words.hashes, 3)[trigram_starts], trigram_offsets
        ),
        *_repetition_ratios(lines.hashes, lines.offsets),
        _means(~np.isin(lines.data[lines.ends - 1], list(b".!?\"'")), lines.offsets),
    ]
    sizes = [
        words.counts,
        _means(words.ends - words.starts, words.offsets),
        words.counts / lines.counts.clip(min=1),
    ]
    return np.vstack([np.sqrt(ratios), np.log1p(sizes)]).T


def _means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.bincount(
        offsets_to_parent_indices(offsets), values, len(offsets) - 1
    ) / np.diff(offsets).clip(min=1)


def _repetition_ratios(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, per text, the fractions of items that duplicate any earlier item and the most frequent item."""
    keys = np.sort(
        offsets_to_parent_indices(offsets) << 46 | (hashes >> 18).view(np.int64)
    )
    runs = run_offsets(keys)
    counts = np.zeros((2, len(offsets) - 1), np.int64)
    np.add.at(counts[0], keys[runs[:-1]] >> 46, np.diff(runs) - 1)
    np.maximum.at(counts[1], keys[runs[:-1]] >> 46, np.diff(runs) - 1)
    return counts / np.diff(offsets).clip(min=1)
