"""Helpers for running vectorized code on bounded-size chunks in Spark tasks, regardless of Spark's batch size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm.ragged import lengths_to_offsets, run_offsets

CHUNK_BYTES = 4 << 20
# Per-row overhead added to the text size. This caps a default-size chunk at 65,536 rows.
_ROW_BYTES = 64


def chunk_bounds(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that divide a batch into chunks of at most ``chunk_bytes`` plus one text. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes).tolist()
    return [slice(*pair) for pair in zip(bounds, bounds[1:], strict=False)]


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[bounds] for bounds in chunk_bounds(batch["text"], chunk_bytes)
        )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that takes a chunk of texts and returns one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[bounds]) for bounds in chunk_bounds(texts, chunk_bytes)
            )

    return F.arrow_udf(process_batches, return_type)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``df`` to the columns returned by ``func``. Requires a ``text`` column."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(chunk)) for chunk in iter_chunks(batches, chunk_bytes)
        ),
        schema,
    )


def map_whole_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch, np.ndarray], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Repartition by integer ``keys`` and call ``func`` with batches of complete groups and their offsets.

    Batching is much cheaper than one call per small group. The caller must ensure that no group is large.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy() for key in keys))

    def process_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = get_group_offsets(batch)
        chunk_rows = 1 + chunk_bytes * len(batch) // max(batch.nbytes, 1)
        bounds = offsets[run_offsets(offsets[:-1] // chunk_rows)].tolist()
        for start, end in zip(bounds, bounds[1:], strict=False):
            yield pa.record_batch(
                func(batch[start:end], get_group_offsets(batch[start:end]))
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = int(get_group_offsets(batch)[-2])
            yield from process_chunks(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        for batch in pending:
            yield from process_chunks(batch)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_batches, schema)
    )
