"""Merge-on-read upsert tables that keep the latest row per key."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.latest import latest_per_key, upsert_latest
from bestiary.operators.materialize import Measured, materialize_with_size
from bestiary.operators.shape import project
from bestiary.paths import SharedPath
from bestiary.sinks.keyed import KeyedTable
from bestiary.sinks.versioned import Part, VersionedTable

# Compact the table once its delta rows exceed this fraction of its base rows. A lower threshold makes reads
# cheaper and writes more expensive; at 0.5, write amplification is about 3x.
COMPACTION_THRESHOLD = 0.5


class UpsertTable:
    """A table whose upsert cost scales with batch size rather than table size.

    Each batch is stored as a delta and merged by ``read``. Batches may be late, duplicated or out of order,
    since ``order`` alone determines the latest row for a key. For the same reason, a deleted key must be
    retained as a tombstone row.
    """

    def __init__(self, path: SharedPath, key: str, order: Sequence[str]) -> None:
        self.stored = VersionedTable(path)
        self.key = key
        self.order = order

    def exists(self) -> bool:
        return self.stored.exists()

    def note(self, name: str, default: Any = None) -> Any:
        return self.stored.note(name, default)

    def start_from(self, rows: DataFrame) -> None:
        """Initialize a new table. Rows with a null ``order`` may have duplicate or null keys."""
        if self.exists():
            raise FileExistsError(f"{self.stored.path} has rows already")
        self.stored.replace(rows)

    def upsert(self, rows: DataFrame, **notes: Any) -> None:
        """Upsert a batch of rows with non-null keys, recording ``notes`` in the same commit."""
        if version := self.stored.latest():
            rows = project(rows, version.schema.names)
            if (
                version.row_count
                > (1 + COMPACTION_THRESHOLD) * version.parts[0].row_count
            ):
                self.stored.replace(self.read(), **version.notes)
        self.stored.append(latest_per_key(rows, [self.key], self.order), **notes)

    def read(self) -> DataFrame:
        base_part, *delta_parts = self.stored.current().parts
        base_df = self.stored.read([base_part])
        return (
            upsert_latest(base_df, self._measured(delta_parts), self.key, self.order)
            if delta_parts
            else base_df
        )

    def _measured(self, parts: Sequence[Part]) -> Measured:
        return Measured(self.stored.read(parts), sum(part.row_count for part in parts))


class StateTable(UpsertTable):
    """Per-key job state, bucketed so that a batch reads only the buckets containing its keys."""

    def __init__(self, path: SharedPath, key: str, order: Sequence[str]) -> None:
        super().__init__(path, key, order)
        self.stored = KeyedTable(path, key)

    def rows_of(self, keys: Measured) -> DataFrame:
        """Return the current rows for distinct ``keys``. Small lookups read little data and don't shuffle it."""
        return self._look_up(keys, self.stored.current().parts)

    def last_change(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows for the last batch's keys before and after that batch was applied."""
        *previous_parts, last_part = self.stored.current().parts
        batch = self._measured([last_part])
        before_df = self._look_up(batch.select(self.key), previous_parts)
        return before_df, latest_per_key(
            before_df.unionByName(batch.rows), [self.key], self.order
        )

    def _look_up(self, keys: Measured, parts: Sequence[Part]) -> DataFrame:
        matched = materialize_with_size(self.stored.rows_of(keys, parts))
        if len(parts) <= 1:
            return matched.rows
        was_updated = F.col(self.order[0]).isNotNull()
        return upsert_latest(
            matched.rows.where(~was_updated),
            matched.where(was_updated),
            self.key,
            self.order,
        )
