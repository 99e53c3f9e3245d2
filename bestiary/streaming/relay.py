"""Staging for sources that a file stream cannot read directly: published tables and single files."""

import math

from pyspark.sql import DataFrame

from bestiary.paths import SharedPath, unique_name
from bestiary.schemas import DeclaredTable
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import conform


class SourceReplacedError(RuntimeError):
    """Raised when a stream's source is overwritten, invalidating the batches already processed."""


class SourceRelay:
    """Copies each new source row exactly once into a staging folder that a file stream can read.

    Each copy is written to a hidden path, then renamed after the source state it covers. These names are the
    only record of progress.
    """

    def __init__(
        self,
        origin: SharedPath,
        table: DeclaredTable,
        folder: SharedPath,
        files_per_copy: int,
    ) -> None:
        self.origin = origin
        self.table = table
        self.folder = folder
        self.files_per_copy = files_per_copy
        self.watched = folder / "state-*"

    def catch_up(self) -> None:
        names = self.folder.names() if self.folder.exists() else []
        last_synced_state = max(
            (
                name.removeprefix("state-")
                for name in names
                if name.startswith("state-")
            ),
            default=None,
        )
        if self.origin.exists() and not self.origin.is_folder():
            self._copy_file(last_synced_state)
        else:
            self._copy_appended(VersionedTable(self.origin), last_synced_state)

    def _copy_file(self, last_synced_state: str | None) -> None:
        state = self.origin.stamp()
        if last_synced_state is None:
            df = self.origin.spark.read.parquet(self.origin.uri)
            self._copy(df, df.count(), state)
        elif last_synced_state != state:
            raise self._replaced()

    def _copy_appended(
        self, source_table: VersionedTable, last_synced_state: str | None
    ) -> None:
        version = source_table.current()
        state = f"{version.number:08d}-{version.parts[0].folder.rpartition('-')[2]}"
        if last_synced_state == state:
            return
        parts = version.parts
        if last_synced_state is not None:
            synced_version, _, first_part_id = last_synced_state.partition("-")
            parts = (
                source_table.appended(int(synced_version), version.number)
                if state.endswith(first_part_id)
                else None
            )
        if not parts:
            raise self._replaced()
        self._copy(
            source_table.read(parts), sum(part.row_count for part in parts), state
        )

    def _copy(self, df: DataFrame, row_count: int, state: str) -> None:
        temp_path = self.folder / unique_name("_draft")
        writer = conform(df, self.table).write
        writer.option(
            "maxRecordsPerFile", math.ceil(row_count / self.files_per_copy)
        ).parquet(temp_path.uri)
        temp_path.rename_to(self.folder / f"state-{state}")

    def _replaced(self) -> SourceReplacedError:
        return SourceReplacedError(
            f"{self.origin} was replaced, not added to: start the stream in a new target"
        )
