"""Hourly full refresh, with a schema check on each step and checkpoints for resuming after a restart.

Under the target folder, ``runs/<hour>/generation_<n>/`` holds the checkpoints, a ``log`` of attempts with each
step's schema check result, and a ``finished`` marker once the run completes.
"""

import json
import math
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bestiary.functions.column_lists import to_recorded_dtype
from bestiary.functions.metrics import METRIC_INPUTS
from bestiary.operators.keys import count_joined
from bestiary.operators.shape import project, stack, with_plain_names
from bestiary.paths import SharedPath, output_folder, unique_name
from bestiary.plans.profile.build import (
    FRAME_RULES,
    build_profile,
    count_types,
    in_generation,
    join_sources,
)
from bestiary.plans.profile.publish import (
    PROFILE_LABELS,
    PROFILE_TABLE,
    describe_column_changes,
    of_generation,
    replace_profile,
)
from bestiary.schemas import CREATURES, REFRESH_SOURCES, DeclaredTable
from bestiary.session import run_concurrently
from bestiary.sinks.catalog import Namespace
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import conform, read_joinable_parts

# Maps each step built by an attempt to its schema and row count.
BuildResults = dict[str, tuple[StructType, int]]


def hourly_refresh(
    spark: SparkSession,
    source: str,
    target: str,
    hour: str | None = None,
    namespace: str | None = None,
    generation: int = 1,
) -> DataFrame:
    """Refresh the profile for ``hour``, defaulting to the current hour. This is the scheduler entry point.

    An interrupted run resumes from its last checkpoint, and a completed hour is not rerun. Each step's schema is
    compared with that of its previous build, and the result is logged as "pass" or "warn". A schema change fails
    the refresh only if it affects a column required by the metrics.
    """
    return HourlyRun(source, SharedPath(spark, target), hour, generation).published(
        namespace
    )


def hourly_refresh_with_restart(
    spark: SparkSession, source: str, target: str | None = None, hour: str | None = None
) -> DataFrame:
    """Simulate recovery: stop a refresh after its first checkpoint, restart it, and return the published profile."""
    interrupted_run = HourlyRun(source, output_folder(spark, target), hour)
    interrupted_run.filtered()
    profile = hourly_refresh(
        spark, source, interrupted_run.folder.uri, interrupted_run.hour
    )
    return profile.select("id", "name", *FRAME_RULES.metrics)


class HourlyRun:
    """A refresh run for one hour, reading from a source location or from the three source DataFrames.

    Each checkpointed step returns its stored result, building it first if it doesn't exist.
    """

    def __init__(
        self,
        source: str | list[DataFrame],
        folder: SharedPath,
        hour: str | None = None,
        generation: int = 1,
    ) -> None:
        self.source = source
        self.folder = folder
        self.hour = utc_hour(hour)
        self.generation = generation
        self.run_folder = self._folder_of(self.hour)
        self._filtered = VersionedTable(self.run_folder / "filtered")

    def filtered(self) -> DataFrame:
        """Return the joined sources, filtered to this generation. This is the only step that reads the sources."""

        def build() -> BuildResults:
            spark, read_at = self.folder.spark, time.time()
            parts = (
                [self.source]
                if isinstance(self.source, list)
                else read_joinable_parts(spark, self.source)
            )
            parts = [
                list(map(_conform_source, part, REFRESH_SOURCES)) for part in parts
            ]
            joined = stack(
                join_sources(part, in_generation(self.generation)) for part in parts
            )
            sources = dict(
                zip(
                    ("base", "battle", "repro"),
                    map(stack, zip(*parts, strict=True)),
                    strict=True,
                )
            )
            _, counts = run_concurrently(
                spark,
                lambda: self._filtered.replace(joined, read_at=read_at),
                lambda: count_joined(sources, "id"),
            )
            return {
                **{
                    name: (source.schema, counts[name])
                    for name, source in sources.items()
                },
                **dict.fromkeys(
                    ("joined", "renamed"), (joined.schema, counts["joined"])
                ),
                "filtered": (joined.schema, self._filtered.current().row_count),
            }

        if not self._filtered.exists():
            self._attempt("filtered", build)
        return self._filtered.read()

    def type_counts(self) -> DataFrame:
        """Return the filtered row count per primary type, used as the lookup table for ``type_count``."""
        filtered_df = self.filtered()
        table = VersionedTable(self.run_folder / "type_counts")

        def build() -> BuildResults:
            fields = [
                filtered_df.schema["id"],
                table.replace(count_types(filtered_df)).schema["type_count"],
            ]
            return {
                "type_count": (StructType(fields), self._filtered.current().row_count)
            }

        if not table.exists():
            self._attempt("type_count", build)
        return table.read()

    def published(self, namespace: str | None = None) -> DataFrame:
        """Publish and return the generation's profile, never overwriting data from a later hour or source read."""
        table_name = of_generation(PROFILE_TABLE, self.generation)
        marker = self.run_folder / "finished"
        table = VersionedTable(self.folder / table_name)
        catalog = Namespace(self.folder, namespace)

        def build() -> BuildResults:
            profile = build_profile(
                self.filtered(), FRAME_RULES, type_counts=self.type_counts()
            )
            replace_profile(
                catalog,
                profile,
                self.generation,
                self._filtered.note("read_at"),
                self.hour,
            )
            steps = {
                metric: ["id", metric]
                for metric in ("base_stats", "egg_hatch_time", "bmi")
            }
            steps |= {"bmi_rank": ["id", "bmi", "bmi_rank"], "profile": profile.columns}
            return {
                step: (project(profile, names).schema, table.current().row_count)
                for step, names in steps.items()
            }

        is_stale = table.note("read_at", 0) > self._filtered.note("read_at", math.inf)
        if marker.exists() or table.note("hour", "") >= self.hour or is_stale:
            # The run may have been interrupted between writing the table and registering it in the catalog.
            catalog.register(table_name, table, PROFILE_LABELS)
        else:
            self.type_counts()
            self._attempt("profile", build)
        if not marker.exists():
            marker.create_text(_utc_now_iso())
        return table.read()

    def _folder_of(self, hour: str) -> SharedPath:
        return self.folder / "runs" / hour / f"generation_{self.generation:d}"

    def _attempt(self, step: str, build: Callable[[], BuildResults]) -> None:
        """Run ``build`` and log one record per built step, or a single failure record if it raises."""
        run_metadata = {
            "hour": self.hour,
            "generation": self.generation,
            "started_at": _utc_now_iso(),
        }
        records = [{"step": step, "status": "failure"}]
        try:
            results = build()
            previous_schemas = self._last_schemas(list(results))
            records = [
                _build_step_record(name, *stats, previous_schemas.get(name))
                for name, stats in results.items()
            ]
        except Exception as error:
            records[0]["error_text"] = str(error)
            raise
        finally:
            run_metadata["finished_at"] = _utc_now_iso()
            json_lines = "\n".join(
                json.dumps(run_metadata | record) for record in records
            )
            (self.run_folder / "log" / f"{unique_name(step)}.json").create_text(
                json_lines
            )

    def _last_schemas(self, steps: Sequence[str]) -> dict[str, StructType]:
        """Return the schemas of an attempt's ``steps`` from the most recent earlier hour that built them."""
        runs_dir = self.folder / "runs"
        earlier_hours = [
            hour
            for hour in (runs_dir.names() if runs_dir.exists() else [])
            if hour < self.hour
        ]
        for log_dir in filter(
            SharedPath.exists,
            (self._folder_of(hour) / "log" for hour in reversed(earlier_hours)),
        ):
            log_texts = [
                (log_dir / name).read_text()
                for name in log_dir.names()
                if name.endswith(".json")
            ]
            entries = [
                json.loads(line) for text in log_texts for line in text.splitlines()
            ]
            if successes := [
                entry
                for entry in entries
                if entry["step"] in steps and entry["status"] == "success"
            ]:
                return {
                    entry["step"]: StructType.fromJson(entry["schema"])
                    for entry in successes
                }
        return {}


def utc_hour(timestamp: str | None) -> str:
    """Truncate an ISO 8601 timestamp to its UTC hour, so the local hour repeated when DST ends maps to two runs."""
    parsed = datetime.fromisoformat(timestamp or _utc_now_iso())
    return (parsed.astimezone(UTC) if parsed.tzinfo else parsed).strftime("%Y-%m-%dT%H")


def _conform_source(rows: DataFrame, table: DeclaredTable) -> DataFrame:
    """Validate only the id and metric inputs, and return all of the source's columns in wide-table order."""
    required_schema = table.narrowed(
        name for name in table.columns if name in ("id", *METRIC_INPUTS)
    )
    columns = with_plain_names(rows).columns
    ordered_columns = [
        name
        for name in dict.fromkeys([*CREATURES.columns, *columns])
        if name in columns
    ]
    return project(conform(rows, required_schema, keep_extra=True), ordered_columns)


def _build_step_record(
    step: str, schema: StructType, row_count: int, previous_schema: StructType | None
) -> dict:
    changes = (
        describe_column_changes(previous_schema, schema) if previous_schema else []
    )
    return {
        "step": step,
        "status": "success",
        "row_count": row_count,
        "schema": schema.jsonValue(),
        "column_schema": [
            {"column_name": field.name, "dtype": to_recorded_dtype(field.dataType)}
            for field in schema
        ],
        "verdict": "warn" if changes else "pass",
        "column_changes": changes,
    }


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat()
