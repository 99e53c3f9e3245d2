"""Word spans to remove from a text. Word and UTF-8 byte offsets are zero-based and end-exclusive."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from bestiary.llm.ragged import as_lists, as_struct
from bestiary.llm.words import WordBatch

SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, start_byte: bigint, end_byte: bigint>>"
)


def spans_by_text(
    words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge word ranges, given as batch-level word indices, into a list of spans for each text."""
    starts, ends = np.sort(starts), np.sort(ends)
    text_indices = words.text_of(starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    text_indices = text_indices[is_boundary[:-1]]
    word_offsets = words.offsets[text_indices]
    byte_offsets = words.text_offsets[text_indices]
    spans = as_struct(
        start=starts - word_offsets,
        end=ends - word_offsets,
        start_byte=words.starts[starts] - byte_offsets,
        end_byte=words.ends[ends - 1] - byte_offsets,
    )
    return as_lists(spans, np.searchsorted(text_indices, np.arange(len(words.offsets))))


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def shift_spans(spans: Column, word_offset: Column, byte_offset: Column) -> Column:
    """Make a passage's spans relative to the full text by adding the passage's word and byte offsets."""

    def shift_span(span: Column) -> Column:
        return _span(
            span.start + word_offset,
            span.end + word_offset,
            span.start_byte + byte_offset,
            span.end_byte + byte_offset,
        )

    return F.transform(spans, shift_span)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent.

    With starts and ends sorted separately, there is a gap wherever a start is greater than the previous end.
    """

    def sort_endpoints(word_field: str, byte_field: str) -> Column:
        return F.sort_array(
            F.transform(
                spans,
                lambda span: F.struct(
                    span[word_field].alias("at"), span[byte_field].alias("byte")
                ),
            )
        )

    def merge(endpoints: Column) -> Column:
        starts, ends = endpoints[0], endpoints[1]
        return F.zip_with(
            F.filter(
                starts,
                lambda start, i: F.coalesce(
                    start.at > F.get(ends, i - 1).at, F.lit(True)
                ),
            ),
            F.filter(
                ends,
                lambda end, i: F.coalesce(
                    end.at < F.get(starts, i + 1).at, F.lit(True)
                ),
            ),
            lambda start, end: _span(start.at, end.at, start.byte, end.byte),
        )

    return _evaluate_once(
        F.array(
            sort_endpoints("start", "start_byte"), sort_endpoints("end", "end_byte")
        ),
        merge,
    )


def count_span_words(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove already merged spans from the text. Surrounding separators are preserved, so words never run together."""

    def get_remaining_segments(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans.end_byte, F.lit(0).cast("long"))
        ends = F.array_append(spans.start_byte, F.length(text_bytes).cast("long"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
        )

    return F.when(
        F.size(spans) > 0,
        F.array_join(_evaluate_once(text.cast("binary"), get_remaining_segments), ""),
    ).otherwise(text)


def _span(start: Column, end: Column, start_byte: Column, end_byte: Column) -> Column:
    return F.struct(
        start.alias("start"),
        end.alias("end"),
        start_byte.alias("start_byte"),
        end_byte.alias("end_byte"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), func)[0]
