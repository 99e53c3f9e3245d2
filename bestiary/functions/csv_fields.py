"""SQL expressions that validate and parse raw records in the deliveries' strict CSV dialect.

Spark's CSV parser repairs malformed quoting and accepts numbers such as ``1e3`` or ``1,5``. Loads must reject
these with a reason, so records are validated with regular expressions and only valid ones are parsed.
"""

from collections.abc import Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
)

from bestiary.functions.sql import sql_array

Types = Mapping[str, DataType]

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|[^",]*+)'
WELL_FORMED_RECORD = rf"{FIELD}(?:,{FIELD})*+"

_FRACTION = r"(?:\.[0-9]++)?+"
INTEGER = "-?[0-9]++"
NUMBER = INTEGER + _FRACTION
BOOLEAN = "(?i:true|false|1|0)"

# Quotes are escaped by doubling. charToEscapeQuoteEscaping defaults to NUL, which would strip NULs from quoted text.
_PARSER_OPTIONS = """map('escape', '"', 'charToEscapeQuoteEscaping', '"')"""


def matches_sql(text: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether ``text`` fully matches ``pattern``."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def raw_fields_sql(record: str) -> str:
    """Return SQL that splits a correctly quoted record into fields, preserving their quotes."""
    return f"regexp_extract_all({record} || ',', r'({FIELD}),')"


def unquoted_sql(field: str) -> str:
    """Return SQL that unquotes and unescapes a raw field. Empty fields become null."""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field} END"""


def structure_error_sql(record: str, num_fields: int | str) -> str:
    """Return SQL for a record's quoting or field count error code, or null if it has neither error."""
    return f"""CASE WHEN NOT {matches_sql(record, WELL_FORMED_RECORD)} THEN 'bad_quoting'
        WHEN size({raw_fields_sql(record)}) != {num_fields} THEN 'bad_field_count' END"""


def fault_sql(record: str, types: Types) -> str:
    """Return SQL for a record's error code, or null if valid. A single-regex fast path covers most valid records."""
    fast_pattern = ",".join(map(_overflow_safe_pattern, types.values()))
    value_error = (
        f"if({first_invalid_column_sql(record, types)} IS NULL, NULL, 'bad_value')"
    )
    return f"if({matches_sql(record, fast_pattern)}, NULL, coalesce({structure_error_sql(record, len(types))}, {value_error}))"


def first_invalid_column_sql(record: str, types: Types) -> str:
    """Return SQL naming the first malformed or out-of-range column of a structurally valid record, or null."""
    type_names = sql_array(dtype.simpleString() for dtype in types.values())
    when_clauses = " ".join(
        f"WHEN '{dtype.simpleString()}' THEN {_is_valid_field_sql(dtype)}"
        for dtype in dict.fromkeys(types.values())
    )
    valid_flags = f"""transform(
        transform({raw_fields_sql(record)}, raw -> {unquoted_sql("raw")}),
        (field, place) -> field IS NULL OR CASE {type_names}[place] {when_clauses} END)"""
    return f"get({sql_array(types)}, int(array_position({valid_flags}, false)) - 1)"


def parse_record_sql(record: str, types: Types) -> str:
    """Return SQL that parses a valid record into a struct. Booleans stay strings, as the parser rejects 1 and 0."""
    parser_types = {
        name: StringType() if dtype == BooleanType() else dtype
        for name, dtype in types.items()
    }
    schema = ", ".join(
        f"{name} {dtype.simpleString()}" for name, dtype in parser_types.items()
    )
    # The parser treats an unquoted U+FFFF as a line terminator.
    all_quoted = f"""array_join(
        transform({raw_fields_sql(record)}, raw -> if(startswith(raw, '"'), raw, '"' || raw || '"')), ',')"""
    text = rf"if(contains({record}, '\uFFFF'), {all_quoted}, {record})"
    return f"from_csv({text}, '{schema}', {_PARSER_OPTIONS})"


def _overflow_safe_pattern(kind: DataType) -> str:
    """Return a regex for fields of the given type that have too few digits to overflow it."""
    if kind == StringType():
        return FIELD
    max_digits = (
        kind.precision - kind.scale - 1 if isinstance(kind, DecimalType) else 18
    )
    integer_pattern = f"-?[0-9]{{1,{max_digits}}}+"
    value_pattern = {BooleanType(): BOOLEAN, LongType(): integer_pattern}.get(
        kind, integer_pattern + _FRACTION
    )
    return f'(?:{value_pattern}|"(?:{value_pattern})?")?+'


def _is_valid_field_sql(kind: DataType) -> str:
    if kind == StringType():
        return "true"
    pattern = {BooleanType(): BOOLEAN, LongType(): INTEGER}.get(kind, NUMBER)
    value = f"try_cast(field AS {kind.simpleString()})"
    in_range = (
        f"abs({value}) < double('Infinity')"
        if kind == DoubleType()
        else f"{value} IS NOT NULL"
    )
    return f"{matches_sql('field', pattern)} AND {in_range}"
