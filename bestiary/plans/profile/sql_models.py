"""The SQL refresh: ten catalog views that analysts can query, and the profile table built on them.

Each model is a SQL template in ``models/``. Its first line is its description, and ``${name}`` is a placeholder for
another view, a source, or a shared expression. A metric model selects the ``${carried}`` columns from
``${creatures}`` and adds its metric. The views pass through the id. The table nests the same four queries and passes
through all columns, so metrics are computed per row: joining the views back on id would fan out duplicate ids.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import (
    BASE_STATS_SQL,
    HATCH_TIME_SQL,
    bmi_sql,
    exact_bmi_sql,
)
from bestiary.functions.sql import sql_name, sql_identifiers
from bestiary.operators.keys import count_joined
from bestiary.operators.materialize import Store, materialize
from bestiary.operators.shape import (
    create_literal_df,
    normalize_column_name,
    with_plain_names,
)
from bestiary.operators.skew import (
    find_hot_keys,
    hot_keys_sql,
    is_hot_sql,
    max_hot_keys,
)
from bestiary.paths import output_folder
from bestiary.plans.profile.build import SQL_RULES
from bestiary.schemas import REFRESH_SOURCES, DeclaredTable
from bestiary.session import (
    get_broadcast_threshold,
    run_concurrently,
    get_hot_key_threshold,
    get_shuffle_partitions,
)
from bestiary.sinks.catalog import Labels, Namespace
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import (
    get_catalog_name,
    read_unchecked,
    resolve_column_names,
    list_table_files,
)

# Views in build order. Each layer depends only on earlier layers.
LAYERS = (
    ("base", "battle", "repro"),
    ("joined",),
    ("renamed",),
    ("filtered",),
    ("bmi", "bmi_rank", "hatch", "stats"),
)
VIEWS = tuple(view for layer in LAYERS for view in layer)
# The models that determine the input rows for the metrics.
ROW_MODELS = tuple(view for layer in LAYERS[:-1] for view in layer)
PROFILE_TABLE = "profile"
METADATA_TABLE = "model_metadata"

_METRIC_MODELS = LAYERS[-1]
# Size of a row holding a BMI, its exact representation and its rank.
_RANK_ROW_BYTES = 116
_PII_MODELS = ("bmi", "bmi_rank", PROFILE_TABLE)
_METADATA_COLUMNS = "model_name string, ordinal int, column_name string, data_type string, materialized string, row_count bigint"


def publish_sql_profile(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    namespace: str | None = None,
    generation: int = 1,
) -> DataFrame:
    """Run the SQL refresh: create the ten views, then overwrite and return the profile table built on them.

    Unlike the main refresh, this gives tied BMIs the same rank, ranks null BMIs first, and omits the type count.
    Each model's schema and the table's row count are recorded in the build metadata.
    """
    catalog = Namespace(output_folder(spark, target), namespace)
    profile_df = SqlModels(catalog).build(source, generation)
    _record_build(catalog, view_counts={})
    return profile_df


def model_build_metadata(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    namespace: str | None = None,
    generation: int = 1,
) -> DataFrame:
    """Run the SQL refresh, then record and return the build metadata, with one row per model and column.

    Unlike a regular refresh, this also computes each view's row count, using a second pass over only the source ids.
    """
    catalog = Namespace(output_folder(spark, target), namespace)
    profile_count = SqlModels(catalog).build(source, generation).count()
    row_counts = count_joined(
        {view: with_plain_names(catalog.read(view)) for view in LAYERS[0]}, "id"
    )
    row_counts |= {
        "renamed": row_counts["joined"],
        **dict.fromkeys(["filtered", *_METRIC_MODELS], profile_count),
    }
    return _record_build(catalog, row_counts).drop("build_id", "built_at")


class SqlModels:
    """Builds the eleven models in a namespace. ``edits`` maps model names to SQL that overrides their files."""

    def __init__(
        self, catalog: Namespace, edits: Mapping[str, str] | None = None
    ) -> None:
        self.catalog, self.spark = catalog, catalog.spark
        self._texts = {
            name: (files(__package__) / "models" / f"{name}.sql").read_text()
            for name in (*VIEWS, PROFILE_TABLE)
        }
        self._headings = {
            name: sql.split("\n")[0].removeprefix("-- ")
            for name, sql in self._texts.items()
        }
        if unknown_models := set(edits or {}) - set(self._texts):
            raise ValueError(f"there are no models {sorted(unknown_models)}")
        self._texts |= edits or {}
        self._names = {
            **{view: catalog.qualified(view) for view in VIEWS},
            "bmi_value": bmi_sql(),
            "exact_bmi": exact_bmi_sql(),
            "egg_hatch_time": HATCH_TIME_SQL,
            "base_stats": BASE_STATS_SQL,
            "partitions": get_shuffle_partitions(self.spark),
            "hot_key_rows": get_hot_key_threshold(self.spark),
            "most_hot_keys": max_hot_keys(self.spark),
            "common_bmis": max(
                get_broadcast_threshold(self.spark) // _RANK_ROW_BYTES,
                max_hot_keys(self.spark),
            ),
        }

    def build(
        self, source: str, generation: int, store: Store = materialize
    ) -> DataFrame:
        """Create or replace the views and table, and return the table. ``store`` materializes the filtered rows."""
        self._names |= {"generation": f"{generation:d}", **self._source_names(source)}
        for layer in LAYERS[:-1]:
            run_concurrently(
                self.spark, *(partial(self._publish_view, view) for view in layer)
            )
        metric_view_tasks = (
            partial(self._publish_view, view) for view in _METRIC_MODELS
        )
        return run_concurrently(
            self.spark, partial(self._publish_table, store), *metric_view_tasks
        )[0]

    def _source_names(self, source: str) -> dict[str, str]:
        template_vars, column_map = {}, {}
        sources = run_concurrently(
            self.spark,
            *(
                partial(_resolve_source, self.catalog, source, spec)
                for spec in REFRESH_SOURCES
            ),
        )
        for table, (name, columns) in zip(REFRESH_SOURCES, sources, strict=True):
            template_vars |= {
                table.name: name,
                f"{table.name}_columns": sql_identifiers(columns),
            }
            column_map |= {
                normalize_column_name(column): sql_name(column) for column in columns
            }
        template_vars["plain_columns"] = ", ".join(
            f"{original} AS {alias}" for alias, original in column_map.items()
        )
        non_null_id_dfs = [
            with_plain_names(self.spark.table(name)).where("id IS NOT NULL")
            for name, _ in sources
        ]
        hot_keys = find_hot_keys(non_null_id_dfs, ["id"])
        return template_vars | {
            "hot_ids": f"({hot_keys_sql(hot_keys)})",
            "is_hot": is_hot_sql(["id"], hot_keys),
        }

    def _publish_view(self, view: str) -> None:
        relation = self.catalog.qualified("filtered")
        passthrough_columns = "creature.id"
        if view == "bmi_rank":
            relation = self._with_metrics(relation, ["bmi"])
            passthrough_columns = "creature.id, creature.bmi"
        query = self._query(view, creatures=relation, carried=passthrough_columns)
        if view == "bmi":
            query = f"SELECT * EXCEPT (exact_bmi) FROM {self._with_exact_bmi(query)}"
        self.catalog.publish_view(view, query, self._labels(view))

    def _publish_table(self, store: Store) -> DataFrame:
        """Publish the profile table, materializing the filtered rows first because the ranking reads them twice."""
        temp_view = f"filtered_{uuid.uuid4().hex}"
        store(self.catalog.read("filtered")).createTempView(temp_view)
        try:
            df = self.spark.sql(
                self._query(
                    PROFILE_TABLE,
                    creatures=self._with_metrics(temp_view, _METRIC_MODELS),
                )
            )
            return self.catalog.publish_table(
                PROFILE_TABLE, df, self._labels(PROFILE_TABLE)
            )
        finally:
            self.spark.catalog.dropTempView(temp_view)

    def _with_metrics(self, relation: str, models: Sequence[str]) -> str:
        for model in models:
            query = self._query(model, creatures=relation, carried="creature.*")
            relation = self._with_exact_bmi(query) if model == "bmi" else f"({query})"
        return relation

    def _with_exact_bmi(self, query: str) -> str:
        is_missing = "exact_bmi" not in self.spark.sql(query).columns
        return (
            f"(SELECT *, 0 AS exact_bmi FROM ({query}))" if is_missing else f"({query})"
        )

    def _query(self, model: str, **template_vars: str) -> str:
        return Template(self._texts[model] + "\n").substitute(
            self._names, **template_vars
        )

    def _labels(self, model: str) -> Labels:
        return Labels(self._headings[model], pii=model in _PII_MODELS)


def _resolve_source(
    catalog: Namespace, source: str, table: DeclaredTable
) -> tuple[str, list[str]]:
    """Return a source's catalog name and the original names of its staged columns.

    A file or flat directory is registered as an external table. A source spanning multiple directories is copied.
    """
    df = read_unchecked(catalog.spark, source, table)
    columns = [
        name
        for name in resolve_column_names(df, table)
        if normalize_column_name(name) not in SQL_RULES.left_out
    ]
    if name := get_catalog_name(source, table):
        return name, columns
    location, *other_locations = list_table_files(catalog.spark, source, table)
    if other_locations or location.partition_columns():
        catalog.publish_table(table.name, df, Labels(table.description))
    else:
        catalog.attach(table.name, location, df.schema, Labels(table.description))
    return catalog.qualified(table.name), columns


def _record_build(catalog: Namespace, view_counts: dict[str, int]) -> DataFrame:
    """Append each model's current schema and row count, if known, to the metadata table under a new build id."""
    row_counts = {
        **view_counts,
        PROFILE_TABLE: VersionedTable(catalog.folder / PROFILE_TABLE)
        .current()
        .row_count,
    }
    metadata_rows = [
        (
            model,
            ordinal,
            name,
            data_type,
            "table" if model == PROFILE_TABLE else "view",
            row_counts.get(model),
        )
        for model in (*VIEWS, PROFILE_TABLE)
        for ordinal, (name, data_type) in enumerate(catalog.read(model).dtypes, start=1)
    ]
    build_columns = {
        "build_id": F.lit(uuid.uuid4().hex),
        "built_at": F.lit(datetime.now(UTC)),
    }
    metadata_table = VersionedTable(catalog.folder / METADATA_TABLE)
    metadata_table.append(
        create_literal_df(catalog.spark, metadata_rows, _METADATA_COLUMNS).withColumns(
            build_columns
        )
    )
    return metadata_table.read().where(F.col("build_id") == build_columns["build_id"])
