"""Loading CSV deliveries into the wide table.

Every job here also accepts ``csv:<folder>`` as its source, and quarantines invalid records in the
``rejected_records`` table with their file, position, text and rejection reason.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators.joins import lookup_join
from bestiary.operators.latest import latest_per_key
from bestiary.operators.materialize import materialize_with_size
from bestiary.paths import SharedPath, output_folder
from bestiary.schemas import CREATURES
from bestiary.session import run_concurrently
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.csv_folder import read_csv_records
from bestiary.sources.csv_records import (
    get_accepted_records,
    validate_by_header,
    validate_by_position,
    get_rejected_records,
)
from bestiary.sources.tables import conform, read_table

REJECTS_TABLE = "rejected_records"

_EMPTY_FIRST_FIELD = r'\A(?:"")?,'


def load_dataset_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the wide table with a delivery's valid records, mapping fields by position.

    Records are never partially loaded: each needs valid quoting and 42 fields that match their types. Empty
    fields become null, and decimals are rounded to their scale. Rows keep their ``record_id``; ids may be
    duplicated or null.
    """
    return _load_records(
        validate_by_position(read_csv_records(spark, source)),
        output_folder(spark, target),
    )


def load_csv_evolving_schema(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the wide table with a delivery mapped by header, allowing added, dropped or reordered columns.

    Header matching is case-insensitive. Missing columns become null, and undeclared columns are stored in
    ``extra_fields``. All records in a file without a usable header are rejected.
    """
    return _load_records(
        validate_by_header(read_csv_records(spark, source)),
        output_folder(spark, target),
        "extra_fields",
    )


def merge_csv_delivery(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Idempotently upsert a delivery into the wide table by id.

    The first merge into ``target`` starts from the wide table at ``source``, which is also the default location
    of ``delivery``. The latest record for an id replaces all rows with that id. ``origin`` indicates whether
    this merge "inserted", "updated" or "kept" each row.
    """
    folder = output_folder(spark, target)
    table = VersionedTable(folder / CREATURES.name)
    current_df = (
        conform(table.read(), CREATURES)
        if table.exists()
        else read_table(spark, source, CREATURES)
    )

    validated_df = validate_by_position(read_csv_records(spark, delivery or source))
    is_id_missing = F.col("arranged").rlike(_EMPTY_FIRST_FIELD)
    validated_df = validated_df.withColumn(
        "reason", F.coalesce("reason", F.when(is_id_missing, "null_id"))
    )
    incoming, _ = run_concurrently(
        spark,
        lambda: materialize_with_size(
            get_latest_records(get_accepted_records(validated_df))
        ),
        lambda: VersionedTable(folder / REJECTS_TABLE).replace(
            get_rejected_records(validated_df)
        ),
    )

    matched_ids_df = lookup_join(
        current_df.select("id"), incoming.select("id"), ["id"], "semi"
    )
    updated_ids = materialize_with_size(
        matched_ids_df.distinct().withColumn("is_known", F.lit(True))
    )
    unchanged_df = lookup_join(current_df, updated_ids, ["id"], "anti").selectExpr(
        "*", "'kept' AS origin"
    )
    upserts_df = lookup_join(incoming.rows, updated_ids, ["id"], "left").selectExpr(
        *CREATURES.columns, "if(is_known, 'updated', 'inserted') AS origin"
    )
    return table.replace(unchanged_df.unionByName(upserts_df))


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the creature columns of the most recently delivered record for each id."""
    return latest_per_key(records_df, ["id"], ["record_id"]).drop("record_id")


def _load_records(
    validated_df: DataFrame, folder: SharedPath, *extra_columns: str
) -> DataFrame:
    loaded_df, _ = run_concurrently(
        folder.spark,
        lambda: VersionedTable(folder / CREATURES.name).replace(
            get_accepted_records(validated_df, *extra_columns)
        ),
        lambda: VersionedTable(folder / REJECTS_TABLE).replace(
            get_rejected_records(validated_df)
        ),
    )
    return loaded_df
