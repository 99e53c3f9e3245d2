"""Read declared tables as streams and run streaming queries with exactly-once batch writes."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from bestiary.operators.shape import create_literal_df
from bestiary.paths import SharedPath, output_folder
from bestiary.schemas import DeclaredTable
from bestiary.session import PARTITIONS_SETTING, set_defaults, get_shuffle_partitions
from bestiary.sinks.catalog import FOLDER_PROPERTY, get_table_properties
from bestiary.sinks.upsert import UpsertTable
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import (
    get_catalog_name,
    conform,
    read_unchecked,
    resolve_column_names,
)
from bestiary.streaming.relay import SourceRelay

# A file backlog is split into at least this many micro-batches, each of bounded size.
BACKLOG_BATCHES = 2
MAX_FILES_PER_BATCH = 10_000
FILES_PER_BATCH_SETTING = "spark.bestiary.filesPerBatch"

_NO_BATCH_ID = -1
_RELAY_INTERVAL_SECONDS = 1
_MAX_FILE_AGE = "100000000d"
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """A streaming job run that processes the available files and stops, or triggers at the ``every`` interval.

    Output tables are written to ``folder``. The checkpoint and other internal state are stored in ``own_folder``.
    """

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        source: str,
        target: str | None,
        every: str | None,
    ) -> None:
        self.spark = spark
        self.source = str(source)
        self.folder = output_folder(spark, target)
        self.own_folder = self.folder / "streams" / name
        self.every = every
        self._relays: list[SourceRelay] = []

    def open(
        self, table: DeclaredTable, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table as a stream with its declared schema, optionally pruned to ``columns``.

        A folder of Parquet files is streamed directly. A published table or a single file is staged by a
        ``SourceRelay``: appends are picked up, and an overwrite fails the stream with ``SourceReplacedError``.
        """
        table = table.narrowed(columns or table.columns)
        if catalog_name := get_catalog_name(self.source, table):
            if published_path := get_table_properties(self.spark, catalog_name).get(
                FOLDER_PROPERTY
            ):
                return self._relayed(SharedPath(self.spark, published_path), table)
            return conform(self.spark.readStream.table(catalog_name), table)
        parquet_path = SharedPath(self.spark, self.source) / f"{table.name}.parquet"
        if not parquet_path.is_folder():
            published_path = SharedPath(self.spark, self.source) / table.name
            return self._relayed(
                parquet_path if parquet_path.exists() else published_path, table
            )

        # Validate any existing files and use them to resolve the actual spelling of the declared column names.
        has_files = bool(self._backlog(parquet_path, table.schema))
        column_names = (
            resolve_column_names(read_unchecked(self.spark, self.source, table), table)
            if has_files
            else table.columns
        )
        schema = StructType(
            [
                StructField(*column)
                for column in zip(column_names, table.types.values(), strict=True)
            ]
        )
        return conform(self._watch(parquet_path, schema), table)

    def open_paths(self, folder: str, pattern: str) -> DataFrame:
        """Stream the ``path`` of each file under ``folder`` that matches a glob pattern, without reading its contents."""
        options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
        existing_files_df = self.spark.read.load(folder, "binaryFile", **options)
        reader = self._file_reader(len(existing_files_df.inputFiles()))
        return reader.load(
            folder, "binaryFile", existing_files_df.schema, **options
        ).select("path")

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Run the streaming query, calling ``process_batch`` on each micro-batch.

        Spark can replay the last batch after a restart, so ``process_batch`` must be idempotent: it has to check
        ``is_batch_pending`` for each table and pass ``batch=batch_id`` when writing. If no data has arrived yet,
        it is called with an empty batch so that its output tables are created.
        """
        checkpoint_path = self.own_folder / "progress"
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint_path.uri
        )
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        set_defaults(
            self.spark,
            {
                **_ROCKSDB_SETTINGS,
                PARTITIONS_SETTING: str(get_shuffle_partitions(self.spark)),
            },
        )
        query = writer.foreachBatch(process_batch).start()
        try:
            while not query.awaitTermination(_RELAY_INTERVAL_SECONDS):
                for relay in self._relays if self.every else []:
                    relay.catch_up()
        finally:
            query.stop()
        if not (checkpoint_path / "commits").names():
            process_batch(
                create_literal_df(self.spark, [], stream_df.schema), _NO_BATCH_ID
            )

    def _file_reader(self, backlog_file_count: int) -> DataStreamReader:
        files_per_batch = int(
            self.spark.conf.get(FILES_PER_BATCH_SETTING, str(MAX_FILES_PER_BATCH))
        )
        if backlog_file_count and not self.every:
            files_per_batch = min(
                files_per_batch, math.ceil(backlog_file_count / BACKLOG_BATCHES)
            )
        # By default Spark ignores a file that is moved in more than a week after it was written.
        return self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )

    def _watch(self, folder: SharedPath, schema: StructType) -> DataFrame:
        return (
            self._file_reader(self._backlog(folder, schema))
            .schema(schema)
            .parquet(folder.uri)
        )

    def _backlog(self, folder: SharedPath, schema: StructType) -> int:
        return len(self.spark.read.schema(schema).parquet(folder.uri).inputFiles())

    def _relayed(self, source_path: SharedPath, table: DeclaredTable) -> DataFrame:
        relay = SourceRelay(
            source_path,
            table,
            self.own_folder / "relayed" / table.name,
            BACKLOG_BATCHES,
        )
        relay.catch_up()
        self._relays.append(relay)
        return self._watch(relay.watched, table.schema)


def is_batch_pending(table: VersionedTable | UpsertTable, batch_id: int) -> bool:
    """Return whether the batch has yet to be committed to ``table``."""
    committed_batch_id = table.note("batch", -math.inf)
    if committed_batch_id > batch_id:
        raise RuntimeError(
            f"the stream is at batch {batch_id} but its table at {committed_batch_id}: its progress was lost"
        )
    return committed_batch_id < batch_id
