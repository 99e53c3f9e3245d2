"""Incremental upserts from the change feed into a stored copy of the wide table."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.times import EPOCH_SQL
from bestiary.paths import output_folder
from bestiary.plans.changes.feed import (
    APPLIED_FILES,
    file_filter_sql,
    read_unapplied_changes,
)
from bestiary.schemas import CHANGE_ORDER, CREATURES
from bestiary.sinks.upsert import UpsertTable
from bestiary.sources.tables import read_table

CURRENT_TABLE = "current_creatures"

# A feed offset: the arrival time in microseconds, with the change id as a tiebreaker.
FeedOffset = list[int]

_ARRIVAL_MICROS = f"timestampdiff(MICROSECOND, {EPOCH_SQL}, received_at)"
_OFFSET_SQL = f"array({_ARRIVAL_MICROS}, change_id)"


def upsert_creature_changes(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert pending changes in arrival order, split into ``batches`` of similar size.

    The latest change per id takes precedence, regardless of its batch. Each batch is committed atomically with a
    checkpoint of its source files and end offset, and the last batch marks those files as applied. The next run
    resumes from the checkpoint and processes new files in full. Unchanged rows have a null ``change_id``.
    """
    table = UpsertTable(
        output_folder(spark, target) / CURRENT_TABLE, "id", CHANGE_ORDER
    )
    if not table.exists():
        table.start_from(to_baseline_changes(read_table(spark, source, CREATURES)))

    applied_files = table.note(APPLIED_FILES, [])
    feed_df = _read_pending_changes(table, spark, source)
    pending_files, end_offsets = _plan_batches(feed_df, batches)
    for start, end in pairwise([None, *end_offsets]):
        checkpoint = {
            "begun_files": pending_files,
            "applied_through": end,
            APPLIED_FILES: applied_files,
        }
        if end == end_offsets[-1]:
            checkpoint = {APPLIED_FILES: sorted({*applied_files, *pending_files})}
        table.upsert(
            _filter_offset_range(feed_df, start, end).where(
                "id IS NOT NULL AND NOT is_done"
            ),
            **checkpoint,
        )
    return (
        table.read().where("NOT is_delete").selectExpr(*CREATURES.columns, "change_id")
    )


def to_baseline_changes(creatures_df: DataFrame) -> DataFrame:
    """Convert release rows to baseline change records that sort before any real change."""
    return creatures_df.selectExpr(
        "*",
        "cast(NULL AS timestamp_ntz) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS is_delete",
    )


def _read_pending_changes(
    table: UpsertTable, spark: SparkSession, source: str
) -> DataFrame:
    feed_df = read_unapplied_changes(spark, source, table.note(APPLIED_FILES, []))
    is_done = "false"
    if last_offset := table.note("applied_through"):
        is_done = f"{file_filter_sql(table.note('begun_files', []))} AND {_OFFSET_SQL} <= {_offset_sql(last_offset)}"
    return feed_df.withColumn("is_done", F.expr(is_done))


def _filter_offset_range(
    df: DataFrame, start: FeedOffset | None, end: FeedOffset | None
) -> DataFrame:
    """Filter to offsets in ``(start, end]``. The redundant ``received_at`` filters allow Parquet predicate pushdown."""
    if start:
        df = df.where(
            f"received_at >= {_arrival_sql(start)} AND {_OFFSET_SQL} > {_offset_sql(start)}"
        )
    if end:
        df = df.where(
            f"received_at <= {_arrival_sql(end)} AND {_OFFSET_SQL} <= {_offset_sql(end)}"
        )
    return df


def _arrival_sql(offset: FeedOffset) -> str:
    return f"{EPOCH_SQL} + INTERVAL 1 MICROSECOND * {offset[0]}L"


def _offset_sql(offset: FeedOffset) -> str:
    return f"array({offset[0]}L, {offset[1]}L)"


def _plan_batches(df: DataFrame, batches: int) -> tuple[list[int], list[FeedOffset]]:
    """Return the file ids to apply and each batch's end offset. Both are empty if nothing is pending."""
    quantiles = [i / batches for i in range(1, batches + 1)]
    arrival_quantiles = F.percentile_approx(
        F.expr(f"if(is_done, NULL, {_ARRIVAL_MICROS})"), quantiles
    )
    files, bounds, max_offset = df.agg(
        F.collect_set("file_id"), arrival_quantiles, F.max(F.expr(_OFFSET_SQL))
    ).first()
    if max_offset is None:
        return [], []
    last_arrival, last_change_id = max_offset
    return files, [
        [arrival, last_change_id]
        for arrival in sorted({*(bounds or [])[:-1], last_arrival})
    ]
