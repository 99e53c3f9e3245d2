"""Column expressions for the schemas recorded in the refresh log as arrays of (column_name, dtype)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType

# Warehouse column type for each recorded dtype that takes no parameters.
SIMPLE_TYPES = {
    "Int64": "INTEGER",
    "Int32": "INTEGER",
    "UInt32": "INTEGER",
    "UInt64": "INTEGER",
    "Float64": "FLOAT",
    "Float32": "FLOAT",
    "Boolean": "BOOLEAN",
    "Utf8": "VARCHAR",
    "String": "VARCHAR",
    "Date": "DATE",
    "Time": "TIME",
    "Decimal": "DECIMAL",
}
# Warehouse column type for each dtype that is matched by base name, ignoring any parameters.
PARAMETERISED_TYPES = {"Datetime": "TIMESTAMP", "Duration": "INTERVAL", "List": "ARRAY"}
FALLBACK_TYPE = "VARIANT"
# Refresh log dtype for each primitive Spark type.
RECORDED_DTYPES = {
    "long": "Int64",
    "integer": "Int32",
    "short": "Int32",
    "byte": "Int32",
    "double": "Float64",
    "float": "Float32",
    "boolean": "Boolean",
    "string": "String",
    "date": "Date",
    "timestamp_ntz": "Datetime(us)",
    "timestamp": "Datetime(us, UTC)",
    "daytimeinterval": "Duration(us)",
}


def to_recorded_dtype(data_type: DataType) -> str:
    """Convert a Spark type to the dtype string used in the refresh log."""
    if isinstance(data_type, DecimalType):
        return f"Decimal({data_type.precision},{data_type.scale})"
    if isinstance(data_type, ArrayType):
        return f"List({to_recorded_dtype(data_type.elementType)})"
    return RECORDED_DTYPES.get(data_type.typeName(), data_type.simpleString())


def filter_named_entries(entries: Column | str) -> Column:
    """Return the entries with a non-null column name, preserving order."""
    return F.filter(entries, lambda entry: entry["column_name"].isNotNull())


def column_set(entries: str) -> Column:
    """Return the sorted, distinct named entries, encoded as unambiguous strings that set functions can hash."""
    encoder = "entry -> length(entry.column_name) || ':' || entry.column_name || coalesce(':' || entry.dtype, '')"
    return F.expr(
        f"sort_array(array_distinct(array_compact(transform({entries}, {encoder}))))"
    )


def diff_schemas(old: str, new: str) -> Column:
    """Return (column_name, change_kind, old_dtype, new_dtype) for each column that differs between two schemas.

    Columns are matched by exact name regardless of order, using the first entry for duplicate names. The
    result is empty if ``old`` is null.
    """
    pairs_sql = f"""transform(
        array_compact(array_union({old}.column_name, {new}.column_name)),
        name -> struct(
            name AS column_name,
            get({old}, int(array_position({old}.column_name, name)) - 1) AS old,
            get({new}, int(array_position({new}.column_name, name)) - 1) AS new))"""
    changes_sql = f"""transform({pairs_sql}, pair -> struct(
        pair.column_name AS column_name,
        CASE WHEN pair.old IS NULL THEN 'added'
            WHEN pair.new IS NULL THEN 'removed'
            WHEN NOT pair.old.dtype <=> pair.new.dtype THEN 'retyped' END AS change_kind,
        pair.old.dtype AS old_dtype,
        pair.new.dtype AS new_dtype))"""
    return F.expr(
        f"if({old} != {new}, filter({changes_sql}, change -> change.change_kind IS NOT NULL), array())"
    )


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def warehouse_type(dtype: Column) -> Column:
    """Map a dtype to its warehouse type. Decimals keep precision and scale because a bare DECIMAL has scale 0."""
    return F.coalesce(
        _map_lookup(SIMPLE_TYPES, dtype),
        _map_lookup(PARAMETERISED_TYPES, F.substring_index(dtype, "(", 1)),
        F.when(
            dtype.rlike(r"\ADecimal\([0-9]+,[0-9]+\)\z"),
            F.regexp_replace(dtype, "Decimal", "DECIMAL"),
        ),
        F.lit(FALLBACK_TYPE),
    )


def create_table_statement(table: Column, names: Column, types: Column) -> Column:
    """Build the warehouse DDL that creates ``table`` with the given column names and types."""
    column_defs = F.zip_with(
        names,
        types,
        lambda name, sql_type: F.format_string(
            '"%s" %s', F.regexp_replace(name, '"', '""'), sql_type
        ),
    )
    return F.format_string(
        "CREATE OR REPLACE TABLE %s (%s);", table, F.array_join(column_defs, ",")
    )
