"""Versioned Parquet tables with atomic overwrites and appends.

Spark's overwrite mode deletes a table before writing the new data. Here, each write goes to a new folder and
becomes visible only when a numbered version file references it. A failed write therefore leaves the previous
version readable, and a job can read the table it is overwriting::

    <table>/data/rows-<random>/part-*.parquet
    <table>/versions/00000001.json

Each table supports one writer at a time. This module never deletes files: ``superseded`` lists the folders that
are safe to remove, and version files must be retained.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bestiary.operators.shape import project
from bestiary.paths import SharedPath, unique_name
from bestiary.schemas import SchemaError

# Once a table has this many parts, an append compacts the smaller ones to limit the number of small files.
MOST_PARTS = 32

# Writes Parquet files into a new folder.
SaveFunction = Callable[[DataFrameWriter, str], None]


@dataclass(frozen=True)
class Part:
    """A data folder produced by a single write."""

    folder: str
    row_count: int

    def partition_values(self) -> dict[str, str]:
        """Parse the partition values from the parent ``column=value`` folders."""
        return dict(segment.split("=", 1) for segment in self.folder.split("/")[:-1])


@dataclass(frozen=True)
class Version:
    """A table snapshot: the base part from the last overwrite, followed by the parts appended since."""

    number: int
    schema: StructType
    parts: list[Part]
    notes: dict[str, Any]

    @property
    def row_count(self) -> int:
        return sum(part.row_count for part in self.parts)


class VersionedTable:
    """A versioned table stored at ``path``, which need not exist yet."""

    def __init__(
        self, path: SharedPath, save: SaveFunction = DataFrameWriter.parquet
    ) -> None:
        self.path = path
        self.data = path / "data"
        self._save = save
        self._seen: Version | None = None

    def exists(self) -> bool:
        return self.latest() is not None

    def latest(self) -> Version | None:
        number = self._latest_number()
        if number and (self._seen is None or self._seen.number != number):
            self._seen = self._version(number)
        return self._seen

    def current(self) -> Version:
        """Return the latest version, or raise ``FileNotFoundError`` if the table doesn't exist."""
        if version := self.latest():
            return version
        raise FileNotFoundError(f"no table is published at {self.path}")

    def note(self, name: str, default: Any = None) -> Any:
        """Return the metadata value that the latest commit recorded under ``name``."""
        version = self.latest()
        return version.notes.get(name, default) if version else default

    def appended(self, after: int, through: int) -> list[Part] | None:
        """Return the parts appended between two versions, or None if the changes were not append-only."""
        version_pairs = list(pairwise(map(self._version, range(after, through + 1))))
        is_append_only = all(
            new.parts[0] == old.parts[0]
            and new.parts[-1] not in old.parts
            and new.row_count == old.row_count + new.parts[-1].row_count
            for old, new in version_pairs
        )
        return [new.parts[-1] for _, new in version_pairs] if is_append_only else None

    def location(self, part: Part) -> SharedPath:
        return self.data / part.folder

    def read(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the full table, or only the given ``parts``."""
        version = self.current()
        return self.read_folders(
            [part.folder for part in (version.parts if parts is None else parts)],
            version.schema,
        )

    def read_folders(self, folders: Collection[str], schema: StructType) -> DataFrame:
        """Read the given folders under ``data``, whether or not they have been committed.

        Partition values come from a write's parent folders. Its subfolders only affect file layout.
        """
        is_unpartitioned = all(folder.startswith("rows-") for folder in folders)
        reader = self.path.spark.read.schema(schema)
        reader = reader.options(
            basePath=self.data.uri, recursiveFileLookup=is_unpartitioned
        )
        return project(
            reader.parquet(*((self.data / folder).uri for folder in folders)),
            schema.names,
        )

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``rows``, record ``notes`` as commit metadata, and read the table back."""
        self.publish(self.latest(), [self._write(rows)], rows.schema, notes)
        return self.read()

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` as the table's last part and record ``notes`` as commit metadata."""
        version = self.latest()
        if version and rows.schema.simpleString() != version.schema.simpleString():
            raise SchemaError(
                f"the rows to append don't have the columns of {self.path}"
            )
        parts = version.parts if version else []
        if len(parts) >= MOST_PARTS:
            to_compact = sorted(parts[1:], key=lambda part: part.row_count)[
                : MOST_PARTS // 2
            ]
            parts = [
                *(part for part in parts if part not in to_compact),
                self._write(self.read(to_compact)),
            ]
        self.publish(version, [*parts, self._write(rows)], rows.schema, notes)

    def publish(
        self,
        after: Version | None,
        parts: list[Part],
        schema: StructType,
        notes: dict[str, Any],
    ) -> None:
        """Make completely written parts the version that follows ``after``. Fails if another writer was quicker."""
        number = after.number + 1 if after else 1
        manifest = {
            "schema": schema.jsonValue(),
            "parts": list(map(asdict, parts)),
            "notes": notes,
        }
        self._version_file(number).create_text(json.dumps(manifest))
        self._seen = Version(number, schema, parts, notes)

    def superseded(self) -> list[SharedPath]:
        """List folders left over from old versions and failed writes. Call only while no job is writing the table."""
        active_folders, folders = {part.folder for part in self.current().parts}, []
        for name in self.data.names():
            folders += (
                [f"{name}/{subfolder}" for subfolder in (self.data / name).names()]
                if "=" in name
                else [name]
            )
        return [
            self.data / folder
            for folder in folders
            if folder not in active_folders and "rows-" in folder
        ]

    def _write(self, rows: DataFrame) -> Part:
        folder = unique_name("rows")
        observation = Observation()
        self._save(
            rows.observe(observation, F.count("*").alias("rows")).write,
            (self.data / folder).uri,
        )
        return Part(folder, observation.get["rows"])

    def _version(self, number: int) -> Version:
        manifest = json.loads(self._version_file(number).read_text())
        parts = [Part(**part) for part in manifest["parts"]]
        return Version(
            number, StructType.fromJson(manifest["schema"]), parts, manifest["notes"]
        )

    def _version_file(self, number: int) -> SharedPath:
        return self.path / "versions" / f"{number:08d}.json"

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search. Numbers are consecutive, so no listing is needed."""
        latest = self._seen.number if self._seen else 0
        step = 1
        while step:
            if self._version_file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
