"""Register published tables and views in the Spark catalog, with descriptions, owners and tags."""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from bestiary.functions.sql import sql_name, sql_identifiers, sql_string_literal
from bestiary.operators.skew import HotKey, is_hot_sql
from bestiary.paths import SharedPath
from bestiary.session import run_concurrently
from bestiary.sinks.versioned import VersionedTable

# The path of the versioned table that backs a view.
FOLDER_PROPERTY = "bestiary.folder"
# A bucketed table has two parts. Tables with the same value for this property assign each key to the same part.
SPLIT_PROPERTY = "bestiary.split"
BUCKETED_PARTS = ("_bucketed", "_spread")

_PART_COLUMN = "stored_part"


@dataclass(frozen=True)
class Labels:
    """Catalog metadata for a table: its description, owner, domain and PII flag."""

    description: str
    owner_team: str = "team:data"
    domain: str = "catalogue"
    pii: bool = False

    @property
    def pii_tag(self) -> str:
        return str(self.pii).lower()

    def properties(self) -> dict[str, str]:
        return {
            "description": self.description,
            "owner_team": self.owner_team,
            "domain": self.domain,
            "pii": self.pii_tag,
        }


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing of a table by one column. Identically bucketed tables join without a shuffle.

    Nulls and ``hot_keys`` would skew their buckets, so their rows are stored unbucketed across many files.
    """

    column: str
    count: int
    hot_keys: Sequence[HotKey] = ()

    def spread_sql(self) -> str:
        return f"({sql_name(self.column)} IS NULL OR {is_hot_sql([self.column], self.hot_keys)})"

    def ddl(self) -> str:
        column = sql_name(self.column)
        return (
            f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {self.count:d} BUCKETS"
        )


def type_ddl(data_type: DataType) -> str:
    """Return the Spark SQL DDL for a type, keeping decimal precision and scale and quoting nested field names."""
    if isinstance(data_type, StructType):
        return f"STRUCT<{columns_ddl(data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{type_ddl(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"MAP<{type_ddl(data_type.keyType)}, {type_ddl(data_type.valueType)}>"
    return data_type.simpleString().upper()


def columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{sql_name(field.name)} {type_ddl(field.dataType)}" for field in schema
    )


class Namespace:
    """A catalog database whose tables are stored in ``folder``. Its default name is derived from that path.

    Each table is published as a view over an external table with its current schema. Spark cannot change a
    table's schema atomically, but it can redefine a view, so the name always resolves.
    """

    def __init__(self, folder: SharedPath, name: str | None = None) -> None:
        location = folder.absolute()
        self.spark = folder.spark
        self.folder = SharedPath(self.spark, location)
        self.name = name or f"bestiary_{_digest(location)}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(self.name)} LOCATION {sql_string_literal(location)}"
        )

    def qualified(self, name: str) -> str:
        return sql_name(self.name, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def properties(self, name: str) -> dict[str, str]:
        return get_table_properties(self.spark, self.qualified(name))

    def label_columns(self, name: str) -> list[Column]:
        """Return a table's catalog labels as literal columns for a report."""
        columns = {
            "owner_team": "owner_team",
            "domain": "domain_tag",
            "pii": "pii_tag",
            "description": "description",
        }
        properties = self.properties(name)
        return [
            F.lit(properties[label]).alias(column) for label, column in columns.items()
        ]

    def publish_view(self, name: str, query: str, labels: Labels) -> None:
        self._point(name, query, labels, {})

    def publish_table(
        self,
        name: str,
        df: DataFrame,
        labels: Labels,
        buckets: BucketSpec | None = None,
        **metadata: object,
    ) -> DataFrame:
        """Write ``df`` in full, then point the view ``name`` at it. Readers never see an empty table.

        With ``buckets``, the view is the union of two tables: ``<name>_bucketed``, and ``<name>_spread`` for the
        unbucketed rows.
        """
        if not buckets:
            table = VersionedTable(self.folder / name)
            table.replace(df, **labels.properties(), **metadata)
            return self.register(name, table, labels)
        bucketed_name, spread_name = (name + suffix for suffix in BUCKETED_PARTS)
        table = VersionedTable(
            self.folder / bucketed_name, partial(self._save_bucketed, buckets)
        )
        run_concurrently(
            self.spark,
            lambda: table.replace(
                df.where(f"NOT {buckets.spread_sql()}").repartition(
                    buckets.count, buckets.column
                )
            ),
            lambda: self.publish_table(
                spread_name, df.where(buckets.spread_sql()), labels
            ),
        )
        self.register(bucketed_name, table, labels, buckets)
        union_query = f"TABLE {self.qualified(bucketed_name)} UNION ALL TABLE {self.qualified(spread_name)}"
        return self._point(
            name, union_query, labels, {SPLIT_PROPERTY: _digest(buckets.spread_sql())}
        )

    def register(
        self,
        name: str,
        table: VersionedTable,
        labels: Labels,
        buckets: BucketSpec | None = None,
        shown: str = "{}",
    ) -> DataFrame:
        """Point the view ``name`` at the current version of a table.

        ``shown`` is the view's query template, in which ``{}`` is replaced by a query for the stored rows.
        """
        version = table.current()
        source_properties = {FOLDER_PROPERTY: table.path.absolute()}
        partition_specs = [
            part.partition_values() | {_PART_COLUMN: _digest(part.folder)}
            for part in version.parts
        ]
        if list(map(len, partition_specs)) == [1]:
            external_table = self._external(
                name,
                table.location(version.parts[0]),
                version.schema,
                buckets and buckets.ddl(),
            )
            return self._point(
                name, shown.format(f"TABLE {external_table}"), labels, source_properties
            )

        # Each part is a partition of the external table, and the view filters to this version's partitions.
        schema = StructType([*version.schema, StructField(_PART_COLUMN, StringType())])
        external_table = self._external(
            name,
            table.data,
            schema,
            f"PARTITIONED BY ({sql_identifiers([*partition_specs, [_PART_COLUMN]][0])})",
        )
        partition_clauses = [
            f"PARTITION ({', '.join(f'{sql_name(key)} = {sql_string_literal(value)}' for key, value in spec.items())}) "
            f"LOCATION {sql_string_literal(table.location(part).absolute())}"
            for part, spec in zip(version.parts, partition_specs, strict=True)
        ]
        if partition_clauses:
            self.spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )
        part_ids_sql = ", ".join(
            [
                "NULL",
                *(sql_string_literal(spec[_PART_COLUMN]) for spec in partition_specs),
            ]
        )
        query = f"SELECT {sql_identifiers(version.schema.names)} FROM {external_table} WHERE {_PART_COLUMN} IN ({part_ids_sql})"
        return self._point(name, shown.format(query), labels, source_properties)

    def attach(
        self, name: str, path: SharedPath, schema: StructType, labels: Labels
    ) -> DataFrame:
        """Point the view ``name`` at existing Parquet files, without copying or deleting any."""
        return self._point(
            name, f"TABLE {self._external(name, path, schema)}", labels, {}
        )

    def _external(
        self,
        name: str,
        path: SharedPath,
        schema: StructType,
        layout_clause: str | None = None,
    ) -> str:
        """Create or repoint the external table with this schema and layout at ``path``; return its qualified name."""
        table_ddl = f"({columns_ddl(schema)}) USING parquet {layout_clause or ''}"
        table = self.qualified(f"{name}_{_digest(table_ddl)}")
        location = sql_string_literal(path.absolute())
        if self.spark.catalog.tableExists(table):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        else:
            self.spark.sql(f"CREATE TABLE {table} {table_ddl} LOCATION {location}")
        return table

    def _point(
        self, name: str, query: str, labels: Labels, source_properties: dict[str, str]
    ) -> DataFrame:
        view = self.qualified(name)
        catalog = self.spark.catalog
        properties = {
            **labels.properties(),
            FOLDER_PROPERTY: "",
            SPLIT_PROPERTY: "",
            **source_properties,
        }
        existing = catalog.getTable(view) if catalog.tableExists(view) else None
        if existing and existing.tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {view}")
        elif existing and existing.tableType != "VIEW":
            raise ValueError(
                f"{view} exists and isn't an external table, so replacing it could lose data"
            )
        if existing and (existing.tableType, existing.description) == (
            "VIEW",
            labels.description,
        ):
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
            self.spark.sql(f"ALTER VIEW {view} SET {_properties_ddl(properties)}")
        else:
            metadata_ddl = f"COMMENT {sql_string_literal(labels.description)} {_properties_ddl(properties)}"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} {metadata_ddl} WITH SCHEMA EVOLUTION AS {query}"
            )
        return self.read(name)

    def _save_bucketed(
        self, buckets: BucketSpec, writer: DataFrameWriter, folder: str
    ) -> None:
        """Write bucketed files through an external staging table, as Spark only buckets named tables."""
        staging_table = self.qualified(f"draft_{uuid.uuid4().hex}")
        writer.bucketBy(buckets.count, buckets.column).sortBy(
            buckets.column
        ).saveAsTable(staging_table, "parquet", path=folder)
        self.spark.sql(f"DROP TABLE {staging_table}")


def get_table_properties(spark: SparkSession, qualified_name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _properties_ddl(properties: dict[str, str]) -> str:
    return f"TBLPROPERTIES ({', '.join(f'{sql_string_literal(name)} = {sql_string_literal(value)}' for name, value in properties.items())})"
