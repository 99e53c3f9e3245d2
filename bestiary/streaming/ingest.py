"""Streaming ingestion of CSV records and of the base, battle and repro source tables."""

import re
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import MEASURES, base_stats, bmi, egg_hatch_time
from bestiary.operators.joins import join_on_key
from bestiary.operators.materialize import materialize, materialize_with_size
from bestiary.operators.shape import stack
from bestiary.paths import SharedPath
from bestiary.plans.ingest.csv_load import REJECTS_TABLE
from bestiary.plans.profile.build import in_generation
from bestiary.schemas import BASE, BATTLE, CREATURES, CSV_RECORDS, REPRO, STATS
from bestiary.session import run_concurrently
from bestiary.sinks.catalog import Labels, Namespace
from bestiary.sinks.keyed import KeyedTable
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.csv_folder import (
    CSV_FILES,
    CSV_PREFIX,
    read_csv_files,
    report_unread_files,
)
from bestiary.sources.csv_records import (
    get_accepted_records,
    validate_by_position,
    get_rejected_records,
)
from bestiary.streaming.runner import StreamJob, is_batch_pending

ARRIVALS_TABLE = "source_arrivals"
JOINED_TABLE = "joined_creatures"

# Each micro-batch of CSV files assigns record IDs from its own range of this size.
_RECORD_IDS_PER_BATCH = 10**11


def stream_csv_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming CSV records to the wide table or the rejects table, and return each record's outcome.

    A ``csv:<folder>`` source streams from a folder of CSV files instead of the CSV records table.
    """
    job = StreamJob(CREATURES.name, spark, source, target, every)
    creatures_table = VersionedTable(job.folder / CREATURES.name)
    rejects_table = VersionedTable(job.folder / REJECTS_TABLE)
    csv_folder = SharedPath(spark, job.source.removeprefix(CSV_PREFIX))

    def load_records(records_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_by_position(records_df)
        outputs = {
            creatures_table: get_accepted_records(validated_df, "file_name"),
            rejects_table: get_rejected_records(validated_df),
        }
        pending_writes = [
            partial(table.append, df, batch=batch_id)
            for table, df in outputs.items()
            if is_batch_pending(table, batch_id)
        ]
        run_concurrently(spark, *pending_writes)

    def load_files(files_df: DataFrame, batch_id: int) -> None:
        # Collecting is safe because files per batch are capped. Escape the paths, since readers treat them as globs.
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file.path))
            for file in files_df.collect()
        ]
        records_df = read_csv_files(csv_folder, paths)
        load_records(
            records_df.withColumn(
                "record_id", F.col("record_id") + batch_id * _RECORD_IDS_PER_BATCH
            ),
            batch_id,
        )

    if job.source.startswith(CSV_PREFIX):
        report_unread_files(csv_folder)
        job.run(job.open_paths(csv_folder.uri, CSV_FILES), load_files)
    else:
        job.run(job.open(CSV_RECORDS), load_records)
    value_columns = ["id", "name", "gen", "type_1", "height_meters", "weight_kilograms"]
    return stack(
        [
            creatures_table.read().selectExpr(
                "record_id", "file_name", "'loaded' AS outcome", *value_columns
            ),
            rejects_table.read().selectExpr(
                "record_id", "file_name", "reason AS outcome"
            ),
        ]
    )


def stream_source_join(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    generation: int = 1,
    namespace: str | None = None,
) -> DataFrame:
    """Incrementally join the three sources and append the creatures of ``generation`` with their row-level metrics.

    Matching rows can arrive arbitrarily late, so none can be evicted. They are buffered in a narrow table
    rather than in stream-stream join state, which would send all rows of a hot key to a single task. Each
    micro-batch appends the join results that include at least one of its rows.
    """
    job = StreamJob(JOINED_TABLE, spark, source, target, every)
    arrivals_table = KeyedTable(job.own_folder / ARRIVALS_TABLE, "id")
    joined_table = VersionedTable(job.folder / JOINED_TABLE)
    catalog = Namespace(job.folder, namespace)
    base_df, battle_df, repro_df = run_concurrently(
        spark,
        lambda: job.open(BASE, ["id", "name", "gen", *MEASURES]),
        lambda: job.open(BATTLE, ["id", "type_1", *STATS]),
        lambda: job.open(REPRO, ["id", "egg_steps"]),
    )
    join_inputs = {
        "base": base_df.where(in_generation(generation)).select(
            "id", "name", bmi().alias("bmi")
        ),
        "battle": battle_df.select("id", "type_1", base_stats().alias("base_stats")),
        "repro": repro_df.select("id", egg_hatch_time().alias("egg_hatch_time")),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(arrivals_table, batch_id):
            arrivals_table.append(batch_df, batch=batch_id)
        if is_batch_pending(joined_table, batch_id):
            joined_table.append(join_new_rows(), batch=batch_id)
        catalog.register(
            JOINED_TABLE,
            joined_table,
            Labels("Creatures whose three source rows have arrived.", pii=True),
        )

    def join_new_rows() -> DataFrame:
        candidates_df = _get_last_batch_and_matches(arrivals_table)
        side_dfs = [
            candidates_df.where(F.col("side") == name).select(
                *df.columns, F.col("is_new").alias(f"new_{name}")
            )
            for name, df in join_inputs.items()
        ]
        new_matches_df = join_on_key(side_dfs).where(
            " OR ".join(f"new_{name}" for name in join_inputs)
        )
        return new_matches_df.select(
            "id", "name", "type_1", "base_stats", "egg_hatch_time", "bmi"
        )

    stream_df = stack(
        df.withColumn("side", F.lit(name)) for name, df in join_inputs.items()
    )
    job.run(stream_df.where("id IS NOT NULL"), process_batch)
    return joined_table.read()


def _get_last_batch_and_matches(arrivals_table: KeyedTable) -> DataFrame:
    """Return the latest batch's rows, flagged ``is_new``, and all earlier rows with a matching ID."""
    *earlier_parts, latest_part = arrivals_table.current().parts
    new_df = arrivals_table.read([latest_part]).withColumn("is_new", F.lit(True))
    if not earlier_parts:
        return new_df
    matching_df = materialize(
        arrivals_table.rows_of(
            materialize_with_size(new_df.select("id").distinct()), earlier_parts
        )
    )
    return new_df.unionByName(matching_df.withColumn("is_new", F.lit(False)))
