"""Registry of all jobs, by category and by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from bestiary.plans.changes import activity, backfill, history, incremental, upsert
from bestiary.plans.estimates import sampling, sketches
from bestiary.plans.ingest import csv_inspect, csv_load, handover, source_tables
from bestiary.plans.learning import (
    anomalies,
    archetypes,
    legendary,
    primary_type,
    similarity,
    weights,
)
from bestiary.plans.monitoring import freshness, lineage, retention, runs, schemas
from bestiary.plans.profile import (
    hourly,
    labelled,
    metrics,
    parity,
    preview,
    publish,
    sql_models,
    step_log,
    validated,
    warehouse,
)
from bestiary.plans.quality import keys, units, values, weaknesses
from bestiary.plans.reports import abilities, matchups, standings, summaries
from bestiary.streaming import changes, ingest, schema_check

Job = Callable[..., DataFrame]

GROUPS: dict[str, list[Job]] = {
    "loading": [
        csv_inspect.csv_load_report,
        csv_inspect.infer_csv_schema,
        csv_inspect.resent_files,
        csv_load.load_dataset_csv,
        csv_load.load_csv_evolving_schema,
        csv_load.merge_csv_delivery,
        source_tables.slice_wide_table,
        source_tables.register_source_tables,
        handover.csv_export_reload,
    ],
    "publishing": [
        publish.publish_frame_profile,
        publish.bucketed_profile_refresh,
        publish.csv_to_published_profile,
        publish.publish_all_generations,
        publish.publish_sorted_by_id,
        validated.publish_validated_profile,
        hourly.hourly_refresh,
        hourly.hourly_refresh_with_restart,
        step_log.read_step_log,
        step_log.step_check_report,
        step_log.publish_step_log,
        step_log.expired_steps,
        sql_models.publish_sql_profile,
        sql_models.model_build_metadata,
        preview.preview_model_edit,
        labelled.publish_labelled_tables,
        warehouse.refresh_in_warehouse,
    ],
    "metrics": [
        metrics.join_three_sources,
        metrics.row_metrics_all_creatures,
        metrics.type_group_size,
        metrics.bmi_ordinal_rank,
        metrics.bmi_competition_rank,
        metrics.hatch_time_ranks,
        parity.profile_parity_report,
        parity.rejoin_metrics_by_id,
    ],
    "changes": [
        upsert.upsert_creature_changes,
        incremental.incremental_profile_refresh,
        history.creature_version_history,
        backfill.type_count_backfill,
        activity.column_edit_counts,
        activity.change_delay_report,
    ],
    "quality": [
        keys.source_key_audit,
        keys.release_diff,
        values.value_rule_checks,
        values.column_profile,
        units.unit_consistency_check,
        units.repair_measures,
        weaknesses.mislabelled_column_scan,
        weaknesses.weakness_consistency_check,
        weaknesses.repair_battle_weaknesses,
    ],
    "monitoring": [
        schemas.schema_change_check,
        schemas.schema_drift_history,
        schemas.ddl_from_schema,
        freshness.row_count_jumps,
        freshness.missed_refresh_gaps,
        runs.refresh_run_summary,
        lineage.pii_tag_lineage,
        lineage.rebuild_after_failure,
        lineage.stale_assets,
        retention.expired_builds,
    ],
    "reports": [
        summaries.type_generation_summary,
        summaries.hatch_time_distribution,
        summaries.weakness_by_type,
        standings.top_bmi_per_type,
        standings.stat_percentile_in_type,
        standings.bmi_rank_movers,
        standings.bmi_outliers_by_type,
        abilities.ability_summary,
        matchups.counter_counts,
        matchups.stat_skyline,
    ],
    "estimates": [
        sketches.approx_bmi_rank,
        sketches.approx_metric_quantiles,
        sketches.approx_changed_creatures,
        sampling.sample_sources_by_id,
    ],
    "learning": [
        similarity.similar_creatures,
        archetypes.stat_archetype_clusters,
        legendary.legendary_classifier,
        weights.impute_missing_weight,
        primary_type.impute_primary_type,
        anomalies.suspicious_entry_scores,
    ],
    "streaming": [
        ingest.stream_csv_ingest,
        ingest.stream_source_join,
        changes.stream_upsert_metrics,
        changes.stream_type_counts,
        changes.stream_hourly_changes,
        changes.stream_bmi_leaders,
        schema_check.stream_schema_check,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in GROUPS.values() for job in jobs}
