"""Input table schemas: table names, columns and data types."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The elemental types, in the order of the catalogue's weakness columns.
TYPES = (
    "normal",
    "fire",
    "water",
    "electric",
    "grass",
    "ice",
    "fighting",
    "poison",
    "ground",
    "flying",
    "psychic",
    "bug",
    "rock",
    "ghost",
    "dragon",
    "dark",
    "steel",
    "fairy",
)
WEAKNESSES = tuple(f"{name}_weakness" for name in TYPES)

# The valid damage factors for a weakness column.
WEAKNESS_FACTORS = (0.0, 0.25, 0.5, 1.0, 2.0, 4.0)

# The six battle stats and their valid range.
STATS = ("hp", "attack", "defense", "sp_attack", "sp_defense", "speed")
LOWEST_STAT, HIGHEST_STAT = 1, 255

# Source file headers that differ from the canonical column name.
HEADER_NAMES = {
    "type_1": "Type 1",
    "type_2": "Type 2",
    "sp_attack": "Sp. Attack",
    "sp_defense": "Sp. Defense",
}


class SchemaError(ValueError):
    """Raised when a table doesn't have the columns or types that a job requires."""


@dataclass(frozen=True)
class DeclaredTable:
    name: str
    description: str
    types: dict[str, DataType]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    def narrowed(self, columns: Iterable[str]) -> "DeclaredTable":
        """Return a copy of this table definition with only the given columns."""
        return DeclaredTable(
            self.name, self.description, {name: self.types[name] for name in columns}
        )


CREATURES = DeclaredTable(
    "raw_creatures",
    "The newest release of the catalogue as one wide table.",
    {
        "id": LongType(),
        "name": StringType(),
        "height_inches": DecimalType(10, 1),
        "height_meters": DecimalType(10, 2),
        "weight_pounds": DecimalType(10, 1),
        "weight_kilograms": DecimalType(10, 1),
        "classification_info": StringType(),
        "forms": StringType(),
        "gen": LongType(),
        "is_legendary": BooleanType(),
        "is_mythical": BooleanType(),
        "type_1": StringType(),
        "type_2": StringType(),
        "abilities": StringType(),
        **dict.fromkeys(STATS, LongType()),
        **dict.fromkeys(WEAKNESSES, DoubleType()),
        "capturing_rate": LongType(),
        "gender_male_ratio": DoubleType(),
        "egg_steps": LongType(),
        "egg_cycles": LongType(),
    },
)


def _column_range_with_id(
    first_col: str, last_col: str, without: Iterable[str] = ()
) -> dict[str, DataType]:
    columns = CREATURES.columns
    column_range = columns[columns.index(first_col) : columns.index(last_col) + 1]
    return {
        name: CREATURES.types[name]
        for name in ("id", *column_range)
        if name not in without
    }


BASE = DeclaredTable(
    "raw_base",
    "Name, size, generation and rarity of each creature.",
    _column_range_with_id("name", "is_mythical"),
)
# Older extracts of the battle table lack dark_weakness, so readers don't require it; newer extracts include it.
BATTLE = DeclaredTable(
    "raw_battle",
    "Types, abilities, stats and weaknesses of each creature.",
    _column_range_with_id("type_1", "fairy_weakness", without=["dark_weakness"]),
)
FULL_BATTLE = DeclaredTable(
    BATTLE.name, BATTLE.description, _column_range_with_id("type_1", "fairy_weakness")
)
REPRO = DeclaredTable(
    "raw_repro",
    "Capture rate, gender ratio and egg figures of each creature.",
    _column_range_with_id("capturing_rate", "egg_cycles"),
)
REFRESH_SOURCES = (BASE, BATTLE, REPRO)
BATTLE_WEAKNESSES = tuple(name for name in WEAKNESSES if name in BATTLE.types)

CSV_RECORDS = DeclaredTable(
    "creature_csv",
    "Delivered CSV files, one row per record; record 1 of a file is its header.",
    {
        "record_id": LongType(),
        "file_name": StringType(),
        "record_no": LongType(),
        "record_text": StringType(),
    },
)
CHANGES = DeclaredTable(
    "creature_changes",
    "Edits since the release: each deletes an id or gives its whole new state.",
    {
        "change_id": LongType(),
        "changed_at": TimestampNTZType(),
        "received_at": TimestampNTZType(),
        "is_delete": BooleanType(),
        **CREATURES.types,
    },
)
# Sort key that orders the changes to an id from earliest to latest.
CHANGE_ORDER = ("changed_at", "change_id")

ASSETS = DeclaredTable(
    "asset_catalog",
    "The files, views and tables that the deployments of the refresh declare.",
    {
        "asset_id": LongType(),
        **dict.fromkeys(
            (
                "namespace_name",
                "asset_name",
                "kind",
                "owner_team",
                "domain_tag",
                "pii_tag",
                "description",
            ),
            StringType(),
        ),
    },
)
ASSET_DEPS = DeclaredTable(
    "asset_deps",
    "Which asset reads which.",
    {"asset_id": LongType(), "upstream_id": LongType()},
)
ASSET_RUNS = DeclaredTable(
    "asset_runs",
    "The refresh log, one row per attempt to build an asset.",
    {
        "event_id": LongType(),
        "run_id": LongType(),
        "asset_id": LongType(),
        "status": StringType(),
        "started_at": TimestampNTZType(),
        "finished_at": TimestampNTZType(),
        "row_count": LongType(),
        "column_schema": ArrayType(
            StructType().add("column_name", StringType()).add("dtype", StringType())
        ),
        "error_text": StringType(),
    },
)
# Sort key that orders an asset's build attempts from earliest to latest.
RUN_ORDER = ("finished_at", "event_id")

DECLARED_TABLES = (
    CREATURES,
    *REFRESH_SOURCES,
    CSV_RECORDS,
    CHANGES,
    ASSETS,
    ASSET_DEPS,
    ASSET_RUNS,
)
