"""Read and report on the step logs written by hourly refreshes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestiary.functions.column_lists import create_table_statement, warehouse_type
from bestiary.functions.sql import sql_array
from bestiary.functions.times import EPOCH_SQL
from bestiary.operators.shape import create_literal_df
from bestiary.paths import SharedPath, output_folder
from bestiary.plans.monitoring.schemas import CHANGE_KINDS
from bestiary.plans.profile.publish import PROFILE_LABELS
from bestiary.schemas import ASSET_DEPS, ASSET_RUNS, ASSETS, BASE, BATTLE, REPRO
from bestiary.sinks.catalog import Labels
from bestiary.sinks.versioned import VersionedTable

# Steps in execution order, with their labels and upstream dependencies.
STEPS = {
    "base": (Labels(BASE.description), []),
    "battle": (Labels(BATTLE.description), []),
    "repro": (Labels(REPRO.description), []),
    "joined": (Labels("The three sources joined on id."), ["base", "battle", "repro"]),
    "renamed": (Labels("The joined rows under plain column names."), ["joined"]),
    "filtered": (Labels("The joined rows of the generation."), ["renamed"]),
    "type_count": (
        Labels("The number of rows of each row's primary type."),
        ["filtered"],
    ),
    "base_stats": (Labels("The sum of each row's six stats."), ["filtered"]),
    "egg_hatch_time": (Labels("Each row's egg steps in hundreds."), ["filtered"]),
    "bmi": (Labels("Each row's BMI.", pii=True), ["filtered"]),
    "bmi_rank": (Labels("Each row's place by BMI.", pii=True), ["bmi"]),
    "profile": (
        PROFILE_LABELS,
        ["filtered", "type_count", "base_stats", "egg_hatch_time", "bmi_rank"],
    ),
}

_LOG_COLUMNS = """hour string, generation bigint, step string, status string, started_at timestamp_ntz,
    finished_at timestamp_ntz, row_count bigint, column_schema array<struct<column_name: string, dtype: string>>,
    error_text string, verdict string, column_changes array<string>"""


def read_step_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the status, row count, schema and check result of every hourly refresh step attempted in ``source``."""
    return spark.read.schema(_LOG_COLUMNS).json(f"{source}/runs/*/*/log/*.json")


def step_check_report(
    spark: SparkSession, source: str, generation: int = 1
) -> DataFrame:
    """Report the schema changes and warehouse DDL for each hour and successful refresh step in ``source``.

    Hours are numbered from 1. The log has about twelve rows per hour, regardless of table size.
    """
    successful_df = read_step_log(spark, source).where(
        f"generation = {generation:d} AND status = 'success'"
    )
    column_names = F.col("column_schema.column_name")
    column_types = F.transform("column_schema.dtype", warehouse_type)
    count_exprs = [
        f"bigint(size(filter(column_changes, text -> text LIKE '{kind} %'))) AS {kind}"
        for kind in CHANGE_KINDS
    ]
    return successful_df.select(
        F.dense_rank()
        .over(Window.partitionBy("generation").orderBy("hour"))
        .alias("hour_no"),
        F.col("step").alias("step_name"),
        "row_count",
        *map(F.expr, count_exprs),
        F.expr("verdict = 'pass' AS passed"),
        create_table_statement(F.col("step"), column_names, column_types).alias(
            "statement"
        ),
    )


def publish_step_log(
    spark: SparkSession, source: str, target: str | None = None, generation: int = 1
) -> DataFrame:
    """Publish the step log in ``source`` as the asset, dependency and run tables used by the monitoring jobs."""
    asset_ids = {step: index for index, step in enumerate(STEPS)}
    assets = [
        (
            asset_ids[step],
            str(source),
            step,
            "table",
            tags.owner_team,
            tags.domain,
            tags.pii_tag,
            tags.description,
        )
        for step, (tags, _) in STEPS.items()
    ]
    deps = [
        (asset_ids[step], asset_ids[upstream])
        for step, (_, inputs) in STEPS.items()
        for upstream in inputs
    ]
    log_df = read_step_log(spark, source).where(f"generation = {generation:d}")
    attempts_df = log_df.selectExpr(
        "*",
        f"array_position({sql_array(STEPS)}, step) - 1 AS asset_id",
        f"timestampdiff(MICROSECOND, {EPOCH_SQL}, finished_at) * {len(STEPS)} + asset_id AS event_id",
        f"timestampdiff(HOUR, {EPOCH_SQL}, cast(hour AS timestamp_ntz)) AS run_id",
    )
    output_dir = output_folder(spark, target)
    VersionedTable(output_dir / ASSETS.name).replace(
        create_literal_df(spark, assets, ASSETS.schema)
    )
    VersionedTable(output_dir / ASSET_DEPS.name).replace(
        create_literal_df(spark, deps, ASSET_DEPS.schema)
    )
    return VersionedTable(output_dir / ASSET_RUNS.name).replace(
        attempts_df.select(ASSET_RUNS.columns)
    )


def expired_steps(spark: SparkSession, source: str) -> DataFrame:
    """List the data ``folder`` of each step checkpoint no longer needed for restarts, for a retention job to delete.

    A checkpoint expires when its run finishes or is superseded by a later finished run of the same generation.
    """
    runs_dir = SharedPath(spark, source) / "runs"
    finished_generations = set()
    expired = []
    for hour in reversed(runs_dir.names() if runs_dir.exists() else []):
        for generation in (runs_dir / hour).names():
            run_dir = runs_dir / hour / generation
            if (run_dir / "finished").exists():
                finished_generations.add(generation)
            data_dirs = [
                run_dir / step / "data"
                for step in run_dir.names()
                if generation in finished_generations
            ]
            expired += [
                (hour, data_dir.uri) for data_dir in data_dirs if data_dir.exists()
            ]
    return create_literal_df(spark, expired, "hour string, folder string")
