"""Exact substring deduplication across a corpus, using a compressed FM-index per shard.

Streaming every document through every shard would be quadratic, so the corpus is sharded by content instead:

1. A window's *anchor* (minimizer) is the minimum hash of its word n-grams, so equal windows have equal anchors.
   Adjacent windows with the same anchor form a *passage*.
2. Passages whose anchor occurs only once in the corpus cannot be duplicates and are filtered out.
3. The rest are deduplicated and shuffled by anchor, so all occurrences of a window land in the same shard.
4. Each shard is indexed and its passages are streamed through the index. Matching statistics that reach the
   window length give the intervals to remove, which are joined back to every occurrence of the passage.

Skewed anchors with too many distinct passages for one shard, such as boilerplate phrases, are split: their
passages go through the same steps again, with whole windows as anchors.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.fm_index import FMIndex, add_sentinels
from bestiary.llm.frames import (
    ROW_KEY,
    Store,
    attach,
    select_keyed_texts,
    working_tables,
)
from bestiary.llm.ragged import (
    from_lists,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from bestiary.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    merge_spans,
    empty_spans,
    shift_spans,
    spans_by_text,
    count_span_words,
)
from bestiary.llm.tasks import map_chunks, map_whole_groups
from bestiary.llm.words import WordBatch, sequence_hashes
from bestiary.operators.joins import lookup_join
from bestiary.operators.materialize import materialize_with_size

_PASSAGE_KEY = ["anchor", "passage_hash"]


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 35,
    anchor_words: int = 8,
    shard_bytes: int = 4 << 20,
    passages_per_anchor: int = 10_000,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences count, including the
    first and repeats within a document, and all are matched against the original input. Adds or replaces the columns
    ``n_words``, ``n_removed``, ``spans`` (merged) and ``clean_text`` (the text with those spans removed).

    Null and empty texts have no words and are left unchanged, as are texts shorter than a window. Texts are never
    truncated. Duplicate rows match each other and are all retained; empty input gives empty output. The remaining
    parameters only tune performance and do not affect the result.
    """
    search = _RepeatSearch(
        window, min(anchor_words, window), shard_bytes, passages_per_anchor
    )
    with working_tables(docs) as store:
        texts = select_keyed_texts(docs).select(
            *ROW_KEY, "text", F.lit(1).cast("long").alias("copies")
        )
        repeated_spans = materialize_with_size(
            _find_repeated_spans(texts, search, store)
        )
    spans = F.col("spans")
    return (
        attach(docs, repeated_spans)
        .withColumn("spans", F.coalesce(spans, empty_spans()))
        .withColumn(
            "n_words",
            F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long"),
        )
        .withColumns(
            {
                "n_removed": count_span_words(spans),
                "clean_text": remove_spans(F.col("text"), spans),
            }
        )
    )


def find_matching_intervals(
    index: FMIndex,
    stream: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    min_counts: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text, start, end) intervals covering all matches of at least ``min_length`` in each ``stream[start:end]``.

    The matching statistic at a position is the length of the longest match ending there. Match starts are
    non-decreasing in the end position, so they are computed by bisection, skipping ranges whose endpoints share a
    match start and positions where a match cannot reach ``min_length``.
    """
    text_indices = np.arange(len(starts))
    suffix_starts, _ = index.search_backward(stream, starts, ends, min_counts)
    matches = [np.stack([text_indices, suffix_starts, ends])]
    gaps = np.stack([text_indices, starts, starts, suffix_starts, ends])
    while gaps.shape[1]:
        _, left_start, left_end, right_start, right_end = gaps
        min_end = np.maximum(left_end + 1, left_start + min_length)
        is_active = (left_start < right_start) & (min_end < right_end)
        text_indices, left_start, left_end, right_start, right_end = gaps[:, is_active]
        end = (min_end[is_active] + right_end - 1) // 2
        start, _ = index.search_backward(
            stream, left_start, end, min_counts[text_indices]
        )
        matches.append(np.stack([text_indices, start, end]))
        gaps = np.hstack(
            [
                [text_indices, left_start, left_end, start, end],
                [text_indices, start, end, right_start, right_end],
            ]
        )
    intervals = np.hstack(matches)
    return tuple(intervals[:, intervals[2] - intervals[1] >= min_length])


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side search steps. Input rows have a ``ROW_KEY``, a ``text`` and its occurrence count, ``copies``."""

    window: int
    anchor_words: int
    shard_bytes: int
    passages_per_anchor: int

    def list_anchors(self, batch: pa.RecordBatch) -> dict:
        words = WordBatch(batch["text"])
        anchors, starts, _, anchor_repeats = self._passages(words)
        text_indices = words.text_of(starts)
        return {
            **{name: batch[name].take(text_indices) for name in ROW_KEY},
            "first_word": starts - words.offsets[text_indices],
            "anchor": anchors,
            "sightings": batch["copies"].to_numpy()[text_indices] + anchor_repeats,
        }

    def cut_passages(self, batch: pa.RecordBatch) -> dict:
        """Extract all passages except those starting at the word positions listed in ``lone``."""
        words = WordBatch(batch["text"])
        anchors, starts, ends, _ = self._passages(words)
        singleton_starts, singleton_offsets = from_lists(batch["lone"])
        is_shared = ~np.isin(
            starts,
            singleton_starts
            + words.offsets[offsets_to_parent_indices(singleton_offsets)],
            kind="table",
        )
        anchors = anchors[is_shared]
        starts = starts[is_shared]
        ends = ends[is_shared]
        text_indices = words.text_of(starts)
        data = words.data.tobytes()
        byte_ranges = zip(
            words.starts[starts].tolist(), words.ends[ends - 1].tolist(), strict=True
        )
        return {
            **{name: batch[name].take(text_indices) for name in [*ROW_KEY, "copies"]},
            "first_word": starts - words.offsets[text_indices],
            "first_byte": words.starts[starts] - words.text_offsets[text_indices],
            "anchor": anchors,
            "text": pa.array(
                [data[start:end] for start, end in byte_ranges], pa.binary()
            ),
        }

    def search_shard(
        self, passages: pa.RecordBatch, _anchor_offsets: np.ndarray
    ) -> dict:
        words = WordBatch(passages["text"])
        encoded = words.strings().dictionary_encode()
        shard, passage_starts = add_sentinels(
            encoded.indices.to_numpy() + 1, words.offsets
        )
        index = FMIndex(shard, len(encoded.dictionary))
        # A passage always matches itself, which counts as a duplicate only if it represents multiple copies.
        min_counts = np.where(passages["copies"].to_numpy() > 1, 1, 2)
        text_indices, starts, ends = find_matching_intervals(
            index,
            shard,
            passage_starts,
            passage_starts + words.counts,
            min_counts,
            self.window,
        )
        spans = spans_by_text(words, starts - text_indices, ends - text_indices)
        return {**{name: passages[name] for name in _PASSAGE_KEY}, "spans": spans}

    def _passages(
        self, words: WordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's anchor, start and end word positions, and whether the anchor repeats within it."""
        hashes = sequence_hashes(words.hashes, self.anchor_words).view(np.int64)
        windows, _ = words.window_starts(self.window)
        anchors = _sliding_minimum(hashes, self.window - self.anchor_words + 1)[windows]
        runs = run_offsets(anchors, windows - np.arange(len(windows)))
        # Split long runs, since periodic text can keep the same anchor indefinitely.
        passages_per_run = -(-np.diff(runs) // (2 * self.window))
        first_windows = np.repeat(
            runs[:-1], passages_per_run
        ) + 2 * self.window * concat_ranges(
            np.zeros_like(passages_per_run), passages_per_run
        )
        last_windows = np.append(first_windows, len(windows))[1:] - 1
        anchor_at_window_start = hashes[windows] == anchors
        anchor_at_window_start[last_windows] = False
        anchor_repeats = np.logical_or.reduceat(anchor_at_window_start, first_windows)
        return (
            anchors[first_windows],
            windows[first_windows],
            windows[last_windows] + self.window,
            anchor_repeats,
        )


def _find_repeated_spans(
    texts: DataFrame, search: _RepeatSearch, store: Store
) -> DataFrame:
    """Return the ``ROW_KEY`` and merged ``spans`` of each text that contains repeated spans."""
    passages = store(_find_shared_passages(texts, search))
    distinct_passages = passages.groupBy(*_PASSAGE_KEY, "text").agg(
        F.sum("copies").alias("copies")
    )

    def search_shards(df: DataFrame) -> DataFrame:
        schema = f"anchor long, passage_hash long, spans {SPANS_TYPE}"
        return map_whole_groups(
            df, ["anchor"], search.search_shard, schema, search.shard_bytes
        )

    matches = search_shards(distinct_passages)
    if search.anchor_words < search.window:
        passage_counts = (
            passages.select(_PASSAGE_KEY).distinct().groupBy("anchor").count()
        )
        skewed_anchors = materialize_with_size(
            passage_counts.where(F.col("count") > search.passages_per_anchor).select(
                "anchor"
            )
        )
        if skewed_anchors.count:
            skewed_texts = lookup_join(
                distinct_passages, skewed_anchors, ["anchor"], "semi"
            ).toDF(*ROW_KEY, "text", "copies")
            skewed_matches = _find_repeated_spans(
                store(skewed_texts), replace(search, anchor_words=search.window), store
            )
            matches = search_shards(
                lookup_join(distinct_passages, skewed_anchors, ["anchor"], "anti")
            ).union(skewed_matches)

    matched_passages = lookup_join(
        passages.drop("text"), matches.where(F.size("spans") > 0), _PASSAGE_KEY
    )
    shifted_spans = shift_spans(
        F.col("spans"), F.col("first_word"), F.col("first_byte")
    )
    text_spans = matched_passages.groupBy(ROW_KEY).agg(
        F.flatten(F.collect_set(shifted_spans)).alias("spans")
    )
    return text_spans.withColumn("spans", merge_spans(F.col("spans")))


def _find_shared_passages(texts: DataFrame, search: _RepeatSearch) -> DataFrame:
    """Return the passages whose anchor occurs more than once.

    The positions of singleton anchors are joined back to their texts and excluded. Aggregation alone finds those
    positions, so anchors are never used as a join key and frequent ones cannot skew the join.
    """
    key_schema = "key_id long, key_hash long"
    anchors = map_chunks(
        texts,
        search.list_anchors,
        f"{key_schema}, first_word long, anchor long, sightings long",
    )
    singletons = (
        anchors.groupBy("anchor")
        .agg(
            F.sum("sightings").alias("sightings"),
            *(F.max(name).alias(name) for name in [*ROW_KEY, "first_word"]),
        )
        .where("sightings = 1")
        .groupBy(ROW_KEY)
        .agg(F.collect_list(F.col("first_word").cast("int")).alias("lone"))
    )
    schema = f"{key_schema}, copies long, first_word long, first_byte long, anchor long, text binary"
    passages = map_chunks(
        lookup_join(texts, singletons, ROW_KEY, "left"),
        search.cut_passages,
        schema,
        1 << 20,
    )
    return passages.withColumn("passage_hash", F.xxhash64("text"))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
