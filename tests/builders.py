"""Builders for small test input tables. All creatures, deliveries and log entries are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bestiary.schemas import (
    CREATURES,
    HEADER_NAMES,
    REFRESH_SOURCES,
    STATS,
    WEAKNESSES,
    DeclaredTable,
)

START_TIME = datetime(2025, 10, 24)
HEADER = ",".join(HEADER_NAMES.get(name, name.upper()) for name in CREATURES.columns)


def make_creature(id: int | None, **overrides: object) -> dict:
    """Build a wide table row from default values and ``overrides``."""
    defaults = {
        "id": id,
        "name": f"Creature {id}",
        "height_inches": Decimal("39.4"),
        "height_meters": Decimal("1.00"),
        "weight_pounds": Decimal("22.0"),
        "weight_kilograms": Decimal("10.0"),
        "classification_info": "Marsh dweller",
        "forms": "['Plain']",
        "gen": 1,
        "is_legendary": False,
        "is_mythical": False,
        "type_1": "Water",
        "type_2": None,
        "abilities": "['Inky Mane']",
        **dict.fromkeys(STATS, 50),
        **dict.fromkeys(WEAKNESSES, 1.0),
        "capturing_rate": 45,
        "gender_male_ratio": 0.5,
        "egg_steps": 5120,
        "egg_cycles": 20,
    }
    return defaults | overrides


def make_sized_creature(
    id: int | None,
    kilograms: str | None,
    meters: str | None = "1.00",
    **overrides: object,
) -> dict:
    """Build a creature row with the given weight and height."""
    weight, height = (
        None if text is None else Decimal(text) for text in (kilograms, meters)
    )
    return make_creature(id, weight_kilograms=weight, height_meters=height, **overrides)


def make_change(
    change_id: int, row: dict, changed: float, received: float | None = None
) -> dict:
    """Build a change event carrying ``row``. ``changed`` and ``received`` are hours after ``START_TIME``."""
    timestamps = {
        "changed_at": hours_after_start(changed),
        "received_at": hours_after_start(changed if received is None else received),
    }
    return {"change_id": change_id, **timestamps, "is_delete": False, **row}


def delete(
    change_id: int, id: int | None, changed: float, received: float | None = None
) -> dict:
    return make_change(change_id, {"id": id}, changed, received) | {"is_delete": True}


def make_asset_run(
    event_id: int,
    asset_id: int,
    hour: float,
    columns: Mapping[str, str] | None,
    **overrides: object,
) -> dict:
    """Build a refresh log entry for a successful run."""
    column_schema = columns and [
        {"column_name": name, "dtype": dtype} for name, dtype in columns.items()
    ]
    timestamps = {
        "started_at": hours_after_start(hour),
        "finished_at": hours_after_start(hour + 0.1),
    }
    return {
        "event_id": event_id,
        "run_id": 1,
        "asset_id": asset_id,
        "status": "success",
        **timestamps,
    } | {
        "column_schema": column_schema,
        **overrides,
    }


def hours_after_start(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def format_csv_line(values: Iterable[object]) -> str:
    """Format values as one correctly quoted CSV record."""
    fields = ("" if value is None else str(value) for value in values)
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set('",\r\n') else field
        for field in fields
    )


def make_csv_records(
    files: Mapping[str, Iterable[str | dict]], first_id: int = 1
) -> list[dict]:
    """Build CSV record rows from a mapping of file names to lines, given as raw strings or creature dicts."""
    records = [
        {"file_name": name, "record_no": record_no, "record_text": _as_text(line)}
        for name, lines in files.items()
        for record_no, line in enumerate(lines, start=1)
    ]
    return [
        {"record_id": record_id, **record}
        for record_id, record in enumerate(records, start=first_id)
    ]


def write_csv(
    path: Path, lines: Iterable[str | dict], line_terminator: str = "\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(_as_text(line) + line_terminator for line in lines).encode()
    )


def make_df(spark: SparkSession, rows: Iterable[Iterable], columns: str) -> DataFrame:
    """Create a multi-partition DataFrame through Arrow, so that reading it needs no Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_creatures_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(CREATURES.schema))
    )


def add_file(folder: Path, table: DeclaredTable, rows: Iterable[dict]) -> str:
    """Add one Parquet file to a table in ``folder``, and return the folder as a source location."""
    table_path = folder / f"{table.name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_path.iterdir())):03d}.parquet"
    # Spark ignores underscore-prefixed files, so renaming after the write prevents partial reads.
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)),
        table_path / f"_{file_name}",
    )
    (table_path / f"_{file_name}").rename(table_path / file_name)
    return str(folder)


def add_creatures(folder: Path, rows: list[dict]) -> str:
    """Add the same creatures to the wide table and to all three source tables."""
    for table in (CREATURES, *REFRESH_SOURCES):
        add_file(folder, table, rows)
    return str(folder)


def _as_text(line: str | dict) -> str:
    return line if isinstance(line, str) else format_csv_line(line.values())
