"""Benchmark contamination detection in training documents, using an FM-index per shard.

Each task indexes the shards it reads, searches them for all benchmark phrases and locates the matches.
The corpus is never shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.fm_index import FMIndex, add_sentinels
from bestiary.llm.frames import iter_broadcast_blocks
from bestiary.llm.ragged import (
    as_lists,
    to_contiguous,
    concat_ranges,
    as_struct,
    run_offsets,
    sorted_unique,
)
from bestiary.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    merge_spans,
    empty_spans,
    spans_by_text,
    count_span_words,
)
from bestiary.llm.tasks import make_text_udf
from bestiary.llm.words import NOT_ALPHANUMERIC, WordBatch, mix64
from bestiary.operators.materialize import materialize
from bestiary.paths import unique_name

_SAMPLE_STRIDE = 16


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    percent: int = 5,
    shard_bytes: int = 2 << 20,
    benchmark_block_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag the words in each document that are covered by a phrase from ``benchmark_df`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A phrase is
    ``window`` consecutive words of an item, or all words of a shorter item. The following columns are added,
    replacing any existing columns with the same names:

    - ``n_words``: the word count, and ``n_hit``: the number of words covered by a phrase match;
    - ``item_ids``: the distinct, sorted ids of matched items. Items with a null id match but are not listed;
    - ``spans``: the matched words as merged spans, and ``clean_text``: the text with those spans removed;
    - ``contaminated``: true if at least one word, and at least ``percent`` percent of all words, matched.

    Null and empty texts in either input have no words, and an empty benchmark matches nothing. Rows are evaluated
    independently, including duplicates; a text longer than ``shard_bytes`` is indexed without splitting. The
    benchmark is sized and broadcast in blocks of at most ``benchmark_block_bytes``, with one corpus pass per block.
    """
    ids_type = f"array<{benchmark_df.schema['item_id'].dataType.simpleString()}>"
    match_type = f"struct<n_words: bigint, item_ids: {ids_type}, spans: {SPANS_TYPE}>"
    match_col = unique_name("found")
    annotated_df = docs_df.withColumns(
        {"item_ids": F.array().cast(ids_type), "spans": empty_spans()}
    )
    for block_index, items in enumerate(
        iter_broadcast_blocks(
            benchmark_df.select("item_id", "text"), benchmark_block_bytes
        )
    ):
        search_udf = make_text_udf(
            _BenchmarkPhrases(items, window).search_shard, match_type, shard_bytes
        )
        matches_df = (
            materialize(annotated_df) if block_index else annotated_df
        ).withColumn(match_col, F.explode(F.array(search_udf("text"))))
        accumulated_cols = {
            name: F.concat(name, F.col(match_col)[name])
            for name in ("item_ids", "spans")
        }
        annotated_df = matches_df.withColumns(
            {"n_words": F.col(match_col).n_words, **accumulated_cols}
        ).drop(match_col)
    spans, n_hit = F.col("spans"), F.col("n_hit")
    return (
        annotated_df.withColumn(
            "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
        )
        .withColumn("spans", merge_spans(spans))
        .withColumns(
            {
                "n_hit": count_span_words(spans),
                "clean_text": remove_spans(F.col("text"), spans),
            }
        )
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))
        )
    )


class _BenchmarkPhrases:
    """The phrases of one benchmark block, stored as ranges of a dictionary-encoded word stream."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = WordBatch(items["text"], NOT_ALPHANUMERIC, lower_case=True)
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._stream = encoded.indices.to_numpy() + 1
        widths = words.counts.clip(1, window)
        counts = words.counts - widths + 1
        self._starts = concat_ranges(words.offsets[:-1], counts)
        self._widths = np.repeat(widths, counts)
        self._items = words.text_of(self._starts)
        self._item_ids = to_contiguous(items["item_id"])

    def search_shard(self, texts: pa.Array) -> pa.StructArray:
        words = WordBatch(texts, NOT_ALPHANUMERIC, lower_case=True)
        # Out-of-vocabulary words cannot match, so map them to the sentinel to keep the wavelet tree shallow.
        symbols = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        shard, text_starts = add_sentinels(symbols, words.offsets)
        index = FMIndex(shard, len(self._vocabulary), _SAMPLE_STRIDE)

        match_starts, sa_ranges = index.search_backward(
            self._stream, self._starts, self._starts + self._widths
        )
        matched = np.flatnonzero(match_starts == self._starts)
        # Identical phrases share a suffix array range, so deduplicate them and locate each only once.
        dedup_keys = sa_ranges[0, matched] * len(shard) + self._widths[matched]
        _, unique_idx, phrase_ids = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        sa_ranges = sa_ranges[:, matched[unique_idx]]
        widths = self._widths[matched[unique_idx]]
        positions = index.locate(sa_ranges)
        phrases = np.repeat(np.arange(len(unique_idx)), sa_ranges[1] - sa_ranges[0])
        hit_texts = np.searchsorted(text_starts, positions, side="right") - 1
        starts = positions - hit_texts

        joined_texts, items = _join_on_phrase(
            (hit_texts, phrases), (phrase_ids, self._items[matched])
        )
        item_ids = as_lists(
            self._item_ids.take(items),
            np.searchsorted(joined_texts, np.arange(len(texts) + 1)),
        )
        spans = spans_by_text(words, starts, starts + widths[phrases])
        return as_struct(n_words=words.counts, item_ids=item_ids, spans=spans)


_Pairs = tuple[np.ndarray, np.ndarray]


def _join_on_phrase(text_phrase_pairs: _Pairs, phrase_item_pairs: _Pairs) -> _Pairs:
    """Return the sorted, distinct (text, item) pairs that share a phrase.

    Phrases with identical item sets, such as those from a prompt template, are collapsed to one representative.
    """
    phrases, items = _distinct_pairs(*phrase_item_pairs)
    offsets = run_offsets(phrases)
    item_set_hashes = np.add.reduceat(mix64(items.view(np.uint64) + 1), offsets[:-1])
    _, representatives, group_ids = np.unique(
        item_set_hashes, return_index=True, return_inverse=True
    )
    texts, phrases = _distinct_pairs(
        text_phrase_pairs[0], representatives[group_ids][text_phrase_pairs[1]]
    )
    counts = np.diff(offsets)[phrases]
    return _distinct_pairs(
        np.repeat(texts, counts), items[concat_ranges(offsets[phrases], counts)]
    )


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> _Pairs:
    return np.divmod(sorted_unique((left << 32) + right), 1 << 32)
