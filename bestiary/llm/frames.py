"""DataFrame helpers shared by the operators: joining results to documents and persisting intermediate tables."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.functions.sql import sql_name
from bestiary.operators.joins import lookup_join
from bestiary.operators.materialize import Measured, materialize_with_size
from bestiary.paths import SharedPath, staging_folder, unique_name
from bestiary.session import session_settings

Store = Callable[[DataFrame], DataFrame]

ROW_KEY = ["key_id", "key_hash"]

# Rows can be several megabytes, so the writer must check its buffer size after every row and keep row groups small.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def row_key() -> dict[str, Column]:
    """Build a composite key that tolerates duplicate or null ids. Rows with the same key have the same text."""
    key_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return dict(zip(ROW_KEY, [key_id, F.xxhash64("text")], strict=True))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").withColumns(row_key())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest the original columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in row_key().items())
    )


def attach(docs: DataFrame, results: Measured) -> DataFrame:
    """Left join the non-key columns of ``results``, which must have at most one row per ``ROW_KEY``, to ``docs``.

    Skewed keys from heavily duplicated rows are spread across several tasks.
    """
    new_cols = [name for name in results.rows.columns if name not in ROW_KEY]
    return lookup_join(
        select_keyed_rows(docs.drop(*new_cols)), results, ROW_KEY, "left"
    ).select("row.*", *map(sql_name, new_cols))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same names.

    Using a generator ensures the struct is evaluated once per row, even under a filter on one of its fields.
    """
    fields = F.inline(F.array(struct))
    return rows.drop(*rows.select(fields).columns).select("*", fields)


def store_in(folder: SharedPath, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new Parquet table in a shared folder, clean up its shuffle files, and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning in later passes.
    """
    path = str(folder / unique_name("table"))
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables(rows: DataFrame) -> Iterator[Store]:
    """Yield a function that persists tables in the session's shared folder until the ``with`` block exits."""
    with staging_folder(rows.sparkSession) as folder:
        yield partial(store_in, folder)


def iter_broadcast_blocks(rows: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate a lookup table and yield it in size-bounded blocks, to be broadcast one at a time.

    Always yields at least one block. Only a single-row block can exceed ``block_bytes``.
    """

    def split(rows: DataFrame, depth: int) -> Iterator[pa.Table]:
        table = materialize_with_size(rows)
        if table.size_bytes <= block_bytes or table.count <= 1:
            if table.count or not depth:
                yield table.rows.toArrow()
            return
        num_buckets = math.ceil(1.25 * table.size_bytes / block_bytes)
        bucket = F.pmod(F.xxhash64(F.lit(depth), *rows.columns), F.lit(num_buckets))
        for bucket_id in range(num_buckets):
            yield from split(table.rows.where(bucket == bucket_id), depth + 1)

    return split(rows.distinct(), 0)
