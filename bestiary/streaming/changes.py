"""Streaming jobs that maintain tables from the change stream.

Changes are applied no matter how late they arrive, so there are no watermarks. Per-id state, including
tombstones, is stored in narrow upsert tables that keep the latest change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestiary.functions.metrics import (
    MEASURES,
    bmi,
    exact_bmi,
    has_positive_measures,
    row_metrics,
)
from bestiary.functions.times import to_epoch_hour, from_epoch_hour
from bestiary.operators.materialize import materialize_with_size
from bestiary.operators.shape import stack
from bestiary.plans.changes.upsert import to_baseline_changes
from bestiary.plans.profile.build import in_generation
from bestiary.plans.reports.standings import get_highest_bmi
from bestiary.schemas import CHANGE_ORDER, CHANGES, CREATURES, STATS
from bestiary.sinks.catalog import Labels, Namespace
from bestiary.sinks.upsert import StateTable, UpsertTable
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_table
from bestiary.streaming.runner import StreamJob, is_batch_pending

METRICS_TABLE = "current_metrics"
TYPE_COUNTS_TABLE = "type_counts"
HOURS_TABLE = "hourly_changes"
LEADERBOARD_TABLE = "bmi_leaders"
STATE_TABLE = "creature_state"

_METRICS_LABELS = Labels("The current metrics of every edited creature.", pii=True)
_CURRENT_METRICS_SQL = """SELECT latest.* EXCEPT (is_delete)
    FROM (SELECT max_by(struct(*), struct(changed_at, change_id)) AS latest FROM ({}) GROUP BY id)
    WHERE NOT latest.is_delete"""


def stream_upsert_metrics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Upsert the current metrics of every changed creature and return the non-deleted rows.

    The latest change per id wins despite late or duplicate delivery, so an older change never restores a deleted id.
    """
    job = StreamJob(METRICS_TABLE, spark, source, target, every)
    table = UpsertTable(job.folder / METRICS_TABLE, "id", CHANGE_ORDER)
    catalog = Namespace(job.folder, namespace)

    def apply_batch(changes: DataFrame, batch_id: int) -> None:
        if is_batch_pending(table, batch_id):
            table.upsert(changes, batch=batch_id)
        catalog.register(
            METRICS_TABLE, table.stored, _METRICS_LABELS, shown=_CURRENT_METRICS_SQL
        )

    dimensions = ["name", "gen", "type_1"]
    change_stream = _open_change_stream(
        job, [*dimensions, "egg_steps", *MEASURES, *STATS]
    )
    job.run(
        change_stream.select(
            "id", "change_id", "changed_at", *dimensions, *row_metrics(), "is_delete"
        ),
        apply_batch,
    )
    return table.read().where("NOT is_delete").drop("is_delete")


def stream_type_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain creature and legendary counts per generation and primary type.

    Only the first batch runs a full aggregation. Later batches update the counts incrementally, subtracting
    the previous rows for their ids and adding the new ones.
    """
    job = StreamJob(TYPE_COUNTS_TABLE, spark, source, target, every)
    state = StateTable(job.own_folder / STATE_TABLE, "id", CHANGE_ORDER)
    counts = VersionedTable(job.folder / TYPE_COUNTS_TABLE)
    columns = ["gen", "type_1", "is_legendary"]
    if not state.exists():
        state.start_from(
            to_baseline_changes(
                read_table(spark, source, CREATURES).select("id", *columns)
            )
        )

    def apply_batch(changes: DataFrame, batch_id: int) -> None:
        if is_batch_pending(state, batch_id):
            state.upsert(changes, batch=batch_id)
        if not counts.exists():
            counts.replace(
                _sum_type_counts(_compute_count_deltas(state.read(), 1)), batch=batch_id
            )
        elif is_batch_pending(counts, batch_id):
            before, after = state.last_change()
            counts.replace(
                _sum_type_counts(
                    counts.read(),
                    _compute_count_deltas(before, -1),
                    _compute_count_deltas(after, 1),
                ),
                batch=batch_id,
            )

    job.run(_open_change_stream(job, columns), apply_batch)
    return counts.read()


def stream_hourly_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count changes per UTC hour to show which hourly refreshes have data to process.

    Redelivered changes are counted once. ``late_changes`` counts those that arrived after their hour ended and
    were therefore missed by that hour's refresh.
    """
    job = StreamJob(HOURS_TABLE, spark, source, target, every)
    hourly_table = VersionedTable(job.folder / HOURS_TABLE)
    counters = {
        "changes": F.lit(True),
        "deletes": F.col("is_delete"),
        "first_gen_upserts": ~F.col("is_delete") & F.col("gen").eqNullSafe(1),
        "late_changes": to_epoch_hour("received_at") > to_epoch_hour("changed_at"),
    }

    def apply_batch(changes: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(hourly_table, batch_id):
            # This batch is already committed, but it must still be evaluated to advance the stream's state store.
            changes.write.format("noop").mode("append").save()
            return
        new_changes = changes.where("is_new")
        combined_df = (
            stack([new_changes, hourly_table.read()])
            if hourly_table.exists()
            else new_changes
        )
        agg_exprs = [
            *(F.sum(name).alias(name) for name in counters),
            F.max("last_received_at").alias("last_received_at"),
        ]
        hourly_table.replace(
            combined_df.groupBy("hour_start").agg(*agg_exprs), batch=batch_id
        )

    changes = job.open(
        CHANGES, [*CHANGE_ORDER, "received_at", "is_delete", "gen"]
    ).select(
        "change_id",
        from_epoch_hour(to_epoch_hour("changed_at")).alias("hour_start"),
        F.col("received_at").alias("last_received_at"),
        *(
            condition.cast("tinyint").alias(name)
            for name, condition in counters.items()
        ),
    )
    job.run(_flag_first_occurrences(changes), apply_batch)
    return hourly_table.read()


def stream_bmi_leaders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    generation: int = 1,
    leaders: int = 100,
    namespace: str | None = None,
) -> DataFrame:
    """Maintain a top-N BMI leaderboard for one generation.

    Any creature may move up when a leader's BMI drops or a leader is removed, so the state holds every id's BMI.
    Only those cases need a full scan. Otherwise, the batch's candidates are looked up by id and merged in.
    """
    job = StreamJob(LEADERBOARD_TABLE, spark, source, target, every)
    state = StateTable(job.own_folder / STATE_TABLE, "id", CHANGE_ORDER)
    leaderboard = VersionedTable(job.folder / LEADERBOARD_TABLE)
    catalog = Namespace(job.folder, namespace)
    eligible_bmi = F.when(
        ~F.col("is_delete") & in_generation(generation) & has_positive_measures(),
        F.struct(exact_bmi().alias("exact_bmi"), bmi().alias("bmi")),
    )
    columns = ["id", *CHANGE_ORDER, eligible_bmi.alias("standing")]
    if not state.exists():
        baseline_df = get_highest_bmi(
            read_table(spark, source, CREATURES).where(in_generation(generation)),
            ["gen"],
        )
        state.start_from(
            to_baseline_changes(baseline_df.select("id", "gen", *MEASURES)).select(
                *columns
            )
        )

    def apply_batch(changes: DataFrame, batch_id: int) -> None:
        if is_batch_pending(state, batch_id):
            state.upsert(changes, batch=batch_id)
        if is_batch_pending(leaderboard, batch_id):
            merged = (
                _merge_leaderboard(leaderboard.read(), changes, state, leaders)
                if leaderboard.exists()
                else None
            )
            leaderboard.replace(
                (
                    _compute_leaderboard(state.read(), leaders)
                    if merged is None
                    else merged
                ),
                batch=batch_id,
            )
        catalog.register(
            LEADERBOARD_TABLE,
            leaderboard,
            Labels("The highest BMIs of one generation.", pii=True),
        )

    job.run(_open_change_stream(job, ["gen", *MEASURES]).select(*columns), apply_batch)
    return leaderboard.read()


def _open_change_stream(job: StreamJob, columns: Sequence[str]) -> DataFrame:
    return job.open(CHANGES, ["id", *CHANGE_ORDER, "is_delete", *columns]).where(
        "id IS NOT NULL"
    )


def _compute_count_deltas(creatures: DataFrame, sign: int) -> DataFrame:
    return creatures.where("NOT is_delete").selectExpr(
        "gen",
        "type_1",
        f"{sign}L AS type_count",
        f"if(is_legendary, {sign}L, 0L) AS legendaries",
    )


def _sum_type_counts(*counts: DataFrame) -> DataFrame:
    agg_exprs = [F.sum(name).alias(name) for name in ("type_count", "legendaries")]
    return (
        stack(counts).groupBy("gen", "type_1").agg(*agg_exprs).where("type_count > 0")
    )


def _merge_leaderboard(
    leaderboard: DataFrame, changes: DataFrame, state: StateTable, top_n: int
) -> DataFrame | None:
    """Merge the batch's candidates into the leaderboard, or return None if a full recompute is needed.

    All other creatures ranked below the previous last entry. They can be ignored if the new last entry has a
    higher BMI, or is the same creature and is unchanged.
    """
    entries = sorted(leaderboard.collect())
    if len(entries) < top_n:
        return None
    cutoff = entries[-1]
    relevant_changes = changes.where(
        F.col("id").isin([row.id for row in entries])
        | (F.col("standing.bmi") > 0.999 * cutoff.bmi)
    )
    changed_ids = materialize_with_size(
        relevant_changes.select("id"),
        edits_of_last=F.count_if(F.col("id") == cutoff.id),
    )
    if not changed_ids.count:
        return leaderboard
    candidates = state.rows_of(
        materialize_with_size(
            changed_ids.rows.union(leaderboard.select("id")).distinct()
        )
    )
    is_unchanged_cutoff = (F.col("id") == cutoff.id) & F.lit(
        not changed_ids.figures["edits_of_last"]
    )
    is_valid_cutoff = (F.col("bmi_rank") == top_n) & (
        (F.col("bmi") > 1.001 * cutoff.bmi) | is_unchanged_cutoff
    )
    merged = materialize_with_size(
        _compute_leaderboard(candidates, top_n), is_whole=F.count_if(is_valid_cutoff)
    )
    return merged.rows if merged.figures["is_whole"] else None


def _compute_leaderboard(state_df: DataFrame, top_n: int) -> DataFrame:
    """Rank the highest BMIs. Each task keeps only its local top N, so the window ranks at most ``top_n`` rows."""
    order = [F.desc("exact_bmi"), "id"]
    top_df = (
        state_df.where("standing IS NOT NULL")
        .select("id", "standing.*")
        .orderBy(*order)
        .limit(top_n)
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("bmi_rank"),
        "id",
        "bmi",
    )


def _flag_first_occurrences(stream: DataFrame) -> DataFrame:
    """Deduplicate each batch and set ``is_new`` on rows not seen in an earlier batch.

    ``dropDuplicates`` would send all copies of a row to one task, whereas partial aggregation combines them before
    the shuffle. ``current_timestamp`` is the batch timestamp, so it stays the same when a batch is replayed.
    """
    timestamped_df = stream.withColumn("seen_at", F.current_timestamp())
    return timestamped_df.groupBy(*stream.columns).agg(
        (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    )
