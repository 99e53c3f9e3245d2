"""Incremental refresh of a published profile from the change feed, without rescanning the wide table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.sql import sql_identifiers
from bestiary.operators.joins import lookup_join
from bestiary.operators.latest import latest_per_key, filter_newer_updates
from bestiary.operators.materialize import materialize, materialize_with_size
from bestiary.operators.shape import project
from bestiary.paths import output_folder
from bestiary.plans.changes.feed import APPLIED_FILES, read_unapplied_changes
from bestiary.plans.profile.build import ProfileRules, build_profile, in_generation
from bestiary.plans.profile.publish import of_generation
from bestiary.schemas import CHANGE_ORDER, CREATURES
from bestiary.session import run_concurrently
from bestiary.sinks.catalog import Labels, Namespace
from bestiary.sinks.upsert import StateTable
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_table

LIVE_PROFILE_TABLE = "live_profile"
LEDGER_TABLE = "applied_changes"
_PROFILE_RULES = ProfileRules()
_PROFILE_LABELS = Labels(
    "The profile of one generation, kept current from the change feed.", pii=True
)


def incremental_profile_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    generation: int = 1,
    namespace: str | None = None,
) -> DataFrame:
    """Refresh a generation's profile from the change feed. Only the first run reads the wide table.

    Changes are merged into the stored rows, then counts and ranks are recomputed, since one edit can shift every
    rank. A ledger stores the latest change per id, including ids outside the profile, so stale or duplicate changes
    are ignored. It also tracks which feed files have been applied, so each run reads only new files.
    """
    catalog = Namespace(output_folder(spark, target), namespace)
    generation_dir = catalog.folder / f"generation_{generation:d}"
    profile_table = VersionedTable(generation_dir / LIVE_PROFILE_TABLE)
    ledger = StateTable(generation_dir / LEDGER_TABLE, "id", CHANGE_ORDER)

    def get_or_create_profile() -> DataFrame:
        if profile_table.exists():
            return profile_table.read()
        release_df = read_table(spark, source, CREATURES).where(
            in_generation(generation)
        )
        return profile_table.replace(build_profile(release_df, _PROFILE_RULES))

    applied_file_ids = ledger.note(APPLIED_FILES, [])
    changes_df = read_unapplied_changes(spark, source, applied_file_ids)
    profile_df, latest_changes, (new_file_ids,) = run_concurrently(
        spark,
        get_or_create_profile,
        lambda: materialize_with_size(
            _get_latest_unapplied_changes(changes_df, ledger, generation)
        ),
        changes_df.agg(F.collect_set("file_id")).first,
    )

    if latest_changes.count:
        unchanged_df = lookup_join(
            project(profile_df, CREATURES.columns),
            latest_changes.select("id"),
            ["id"],
            "anti",
        )
        upserts_df = latest_changes.rows.where("member IS NOT NULL").select("member.*")
        profile_df = profile_table.replace(
            build_profile(
                materialize(unchanged_df.unionByName(upserts_df)), _PROFILE_RULES
            )
        )
    if new_file_ids:
        # Commit the ledger last, so the same changes are replayed after a crash.
        ledger.upsert(
            latest_changes.rows.drop("member"),
            **{APPLIED_FILES: applied_file_ids + new_file_ids},
        )
    catalog.register(
        of_generation(LIVE_PROFILE_TABLE, generation), profile_table, _PROFILE_LABELS
    )
    return profile_df.select("id", "name", "type_1", *_PROFILE_RULES.metrics)


def _get_latest_unapplied_changes(
    changes_df: DataFrame, ledger: StateTable, generation: int
) -> DataFrame:
    """Return the latest change per id, unless the ledger already has that change or a newer one.

    Only changes that put their id in the profile carry their payload through the shuffle, as ``member``.
    """
    record = F.expr(f"struct({sql_identifiers(CREATURES.columns)})")
    payload = F.when(~F.col("is_delete") & in_generation(generation), record)
    keyed_df = changes_df.where("id IS NOT NULL").select(
        "id", *CHANGE_ORDER, payload.alias("member")
    )
    latest_df = latest_per_key(keyed_df, ["id"], CHANGE_ORDER)
    if not ledger.exists():
        return latest_df
    updates = materialize_with_size(latest_df)
    return filter_newer_updates(
        updates.rows, ledger.rows_of(updates.select("id")), "id", CHANGE_ORDER
    )
