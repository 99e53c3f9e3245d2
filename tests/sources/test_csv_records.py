"""Test the CSV record parser against a pure Python reference parser. The corrupted records are synthetic test data."""

import math
import re
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from bestiary.schemas import CREATURES, CSV_RECORDS
from bestiary.sources.csv_records import (
    get_accepted_records,
    validate_by_header,
    validate_by_position,
    get_rejected_records,
)
from tests.builders import HEADER, make_creature, format_csv_line, make_csv_records
from tests.comparison import rows_of
from tests.odd_tables import BAD_FIELDS, CSV_CHARACTERS, LARGEST, SMALLEST, TEXTS


def split(record):
    """Split a CSV record into fields, one character at a time. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in record:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def convert_field(field, data_type):
    """Convert a CSV field to the given data type. Raise ValueError if it is invalid or out of range."""
    if field == "" or data_type == StringType():
        return field or None
    if data_type == BooleanType():
        return ["false", "0", "true", "1"].index(field.lower()) >= 2
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", field):
        raise ValueError(field)
    if data_type == LongType():
        value = int(field)
        in_range = SMALLEST <= int(field) <= LARGEST
    elif data_type == DoubleType():
        value = float(field)
        in_range = math.isfinite(float(field))
    else:
        value = Decimal(field).quantize(
            Decimal(10) ** -data_type.scale, ROUND_HALF_UP, Context(prec=1000)
        )
        in_range = abs(value) < 10 ** (data_type.precision - data_type.scale)
    if not in_range:
        raise ValueError(field)
    return value


def parse_record(record):
    """Return (values, None) for a valid record, or (None, (reason, bad_column)) for a rejected one."""
    fields, values = split(record), []
    if fields is None or len(fields) != len(CREATURES.columns):
        return None, ("bad_quoting" if fields is None else "bad_field_count", None)
    for field, (name, data_type) in zip(fields, CREATURES.types.items()):
        try:
            values.append(convert_field(field, data_type))
        except ValueError:
            return None, ("bad_value", name)
    return values, None


def generate_mutated_record(random):
    fields = [
        format_csv_line([value])
        for value in make_creature(random.randrange(99)).values()
    ]
    noise = "".join(random.choices(CSV_CHARACTERS + "-.019", k=random.randrange(6)))
    mutations = [
        noise,
        format_csv_line([noise]),
        random.choice(BAD_FIELDS),
        format_csv_line([random.choice(TEXTS)]),
    ]
    fields[random.choice([1, 6, 13, random.randrange(len(fields))])] = random.choice(
        mutations
    )
    if random.random() < 0.2:
        fields = [field if '"' in field else f'"{field}"' for field in fields]
    return ",".join(fields)


def test_validation_and_casting_of_mutated_records_match_reference_parser(spark):
    random = Random(0)
    records = make_csv_records(
        {
            "mutated.csv": [
                HEADER,
                *(generate_mutated_record(random) for _ in range(6000)),
            ]
        }
    )
    parsed = {
        record["record_id"]: parse_record(record["record_text"])
        for record in records[1:]
    }

    validated_df = validate_by_position(
        spark.createDataFrame(records, CSV_RECORDS.schema)
    )
    expected_rejects = [
        (record_id, *error) for record_id, (_, error) in parsed.items() if error
    ]
    assert (
        rows_of(get_rejected_records(validated_df), "record_id", "reason", "bad_column")
        == expected_rejects
    )
    assert rows_of(get_accepted_records(validated_df)) == [
        (record_id, *values) for record_id, (values, _) in parsed.items() if values
    ]
    assert 1000 < len(expected_rejects) < 5000


def test_large_field_of_quotes_and_commas_is_not_truncated(spark):
    name = '",' * 500_000
    records_df = spark.createDataFrame(
        make_csv_records({"long.csv": [HEADER, make_creature(1, name=name)]}),
        CSV_RECORDS.schema,
    )
    assert rows_of(get_accepted_records(validate_by_position(records_df)), "name") == [
        (name,)
    ]


def test_validate_by_header_reports_rejection_reasons(spark):
    files = {
        "headless.csv": ["dropped below", "1,a"],
        "broken.csv": ['ID,"NAME', "1,a"],
        "short.csv": ["Sp. Attack,ID", "7,1", "high,2", "7", '7,"3'],
    }
    validated_df = validate_by_header(
        spark.createDataFrame(make_csv_records(files)[1:], CSV_RECORDS.schema)
    )
    assert rows_of(get_accepted_records(validated_df), "id", "sp_attack", "name") == [
        (1, 7, None)
    ]
    assert rows_of(
        get_rejected_records(validated_df),
        "file_name",
        "record_no",
        "reason",
        "bad_column",
    ) == [
        ("broken.csv", 2, "bad_header", None),
        ("headless.csv", 2, "no_header", None),
        ("short.csv", 3, "bad_value", "sp_attack"),
        ("short.csv", 4, "bad_field_count", None),
        ("short.csv", 5, "bad_quoting", None),
    ]
