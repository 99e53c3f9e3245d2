"""Generate a full set of small edge-case tables. All data, including the corrupted records, is synthetic.

The tables cover nulls in every nullable column, exact duplicates, duplicate ids with conflicting values, hot keys
with a third of the rows, boundary values for each type, and strings that are hard to quote or sort.
"""

import math
from decimal import Decimal
from pathlib import Path
from random import Random

from bestiary.schemas import (
    ASSET_DEPS,
    ASSET_RUNS,
    ASSETS,
    BASE,
    BATTLE,
    CHANGES,
    CREATURES,
    CSV_RECORDS,
    REPRO,
    STATS,
    TYPES,
    WEAKNESS_FACTORS,
    WEAKNESSES,
)
from tests.builders import (
    HEADER,
    add_file,
    make_asset_run,
    make_creature,
    format_csv_line,
    delete,
    make_csv_records,
    make_change,
    hours_after_start,
    make_sized_creature,
)

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
HOT_ID = 7
IDS = [*range(-2, 150), 2**53, 2**53 + 1, LARGEST, SMALLEST]

# Characters that some CSV parsers treat specially, plus one ordinary character.
CSV_CHARACTERS = '",\\\r\n \t#\x00\N{BYTE ORDER MARK}' + chr(0xFFFF) + "a"
TEXTS = [
    "",
    " ",
    " padded ",
    "NULL",
    "\\N",
    "ends in \\",
    '\\"',
    '"',
    '""',
    'say "hi", twice',
    "#remark",
    "line\nbreak",
    "return\r\nand break",
    "lone\rreturn",
    "ends in a return\r",
    "\n",
    "\ttab",
    "nul\x00byte",
    "not a character: " + chr(0xFFFF) + ".",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked",
    "café",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{DRAGON}",
    'long, "long" ' * 2300,
]
DOUBLES = [math.nan, math.inf, -math.inf, -0.0, -1.0, 3.0, 0.1 + 0.2, 1e-300]
INTEGERS = [
    0,
    -1,
    -50,
    -150,
    1,
    100,
    101,
    256,
    999,
    2**31 - 1,
    2**53 + 1,
    LARGEST,
    SMALLEST,
]
TYPE_NAMES = ["water", "WATER", "Water ", " Fire", "\tFire", "", "???"]
ABILITY_LISTS = [
    "",
    "[]",
    ",,",
    "Inky Mane",
    "['Inky Mane', 'INKY MANE']",
    "[\"Fen Keeper's Oath\", ' Élan ']",
    "['\N{FULLWIDTH TILDE}', '\N{DRAGON}', 'Moss']",
    str([f"Trick {number}" for number in range(60)]),
    str([f"Trick {number}" for number in range(30, 90)]),
]
# The largest height/weight pairs produce distinct BMIs that round to the same double.
HEIGHTS = ["0.00", "-0.50", "0.01", "170.00", "99999999.99", "99999999.98"]
WEIGHTS = ["0.0", "-3.5", "0.1", "999999999.9", "999999999.7", "-999999999.9"]
WRONG_UNITS = [
    make_sized_creature(500, "22.0"),
    make_sized_creature(501, "10.0", "100.00"),
    make_sized_creature(502, "10.1", "1.10"),
    make_sized_creature(503, "9.8", "0.90"),
]
BAD_FIELDS = [
    *(
        "unknown",
        "N/A",
        '"1,5"',
        " 1",
        "1 ",
        "+1",
        "1.",
        ".5",
        "1e3",
        "--1",
        "NaN",
        "yes",
        '"1\n"',
    ),
    "\N{ARABIC-INDIC DIGIT THREE}",
    *(
        'a"b',
        '"open',
        '"closed"on',
        '""',
        '"7"',
        "-0",
        "007",
        "1.0",
        "TrUe",
        "0",
        "0.05",
        "-0.05",
        "1.005",
    ),
    *(
        "999999999.95",
        "99999999.994",
        str(LARGEST),
        str(LARGEST + 1),
        str(SMALLEST),
        "9" * 400,
        "0." + "4" * 60,
    ),
]
COLUMN_NAMES = ["id", "ID", "name", 'say "hi"', "Sp. Attack", "café", "", "100%s", None]
DTYPES = [
    *(
        "Int64",
        "UInt32",
        "Float32",
        "Boolean",
        "Utf8",
        "String",
        "Date",
        "Time",
        "int64",
        "Int8",
        "",
        None,
    ),
    *(
        "Datetime",
        "Datetime(us)",
        "Datetimes",
        "Duration(\n",
        "List(List(Int64))",
        "Date(x)",
        "Object",
    ),
    *(
        "Decimal",
        "Decimal(10,1)",
        "Decimal(10, 1)",
        "Decimal(None,2)",
        "Decimal(10,1)\n",
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write each table as two files in random row order and return the directory as a source location."""
    random = Random(seed)
    release = [_generate_creature(random, id) for id in IDS]
    tables = [
        (
            CREATURES,
            _corrupt_release(random, release)
            + [_generate_creature(random, HOT_ID) for _ in range(80)],
        ),
        (
            BASE,
            _corrupt_release(random, release)
            + [_generate_creature(random, HOT_ID) | {"gen": 2} for _ in range(80)]
            + WRONG_UNITS,
        ),
        (BATTLE, _corrupt_release(random, release) + [release[0] | {"id": None}] * 80),
        (REPRO, _corrupt_release(random, release)),
        (CSV_RECORDS, _generate_csv_records(random)),
        (CHANGES, _generate_changes(random)),
        (ASSETS, _generate_assets(random)),
        (ASSET_DEPS, _generate_dependencies(random)),
        (ASSET_RUNS, _generate_asset_runs(random)),
    ]
    for table, rows in tables:
        random.shuffle(rows)
        add_file(output_dir, table, rows[::2])
        add_file(output_dir, table, rows[1::2])
    return str(output_dir)


def _generate_creature(random: Random, id: int | None, oddness: float = 0.15) -> dict:
    def sample_value(
        typical_values: list, edge_cases: list, edge_case_rate: float = oddness
    ) -> object:
        return random.choice(
            [*edge_cases, None] if random.random() < edge_case_rate else typical_values
        )

    def sample_measurement(
        typical_values: list[str], edge_cases: list[str]
    ) -> Decimal | None:
        return sample_value(
            list(map(Decimal, typical_values)),
            list(map(Decimal, edge_cases)),
            2 * oddness,
        )

    primary_type = random.choice(["water"] * 8 + list(TYPES))
    factors = Random(primary_type).choices(WEAKNESS_FACTORS, k=len(WEAKNESSES))
    abilities = random.sample(
        ["Inky Mane", "Moss", "Ember", "Gale", "Thorn"], random.randint(1, 3)
    )
    return make_creature(
        id,
        **{
            name: sample_value(["Moss", "Fen"], TEXTS, 2 * oddness)
            for name in ("name", "classification_info", "forms")
        },
        height_inches=sample_measurement(["11.8", "39.4", "500.0"], WEIGHTS),
        height_meters=sample_measurement(
            ["0.30", "0.70", "1.00", "2.00", "12.60"], HEIGHTS
        ),
        weight_pounds=sample_measurement(["2.0", "22.0"], WEIGHTS),
        weight_kilograms=sample_measurement(
            ["0.9", "4.9", "6.9", "10.0", "40.0", "40.1"], WEIGHTS
        ),
        gen=sample_value([1, 1, 1, 2, 3], [0, -1, LARGEST]),
        is_legendary=sample_value([False, False, True], []),
        is_mythical=sample_value([False, True], []),
        type_1=sample_value([primary_type.title()], TYPE_NAMES),
        type_2=sample_value([None, None, "Flying"], TYPE_NAMES),
        abilities=sample_value([str(abilities)], ABILITY_LISTS),
        **{
            stat: sample_value([1, 40, 41, 90, 255], INTEGERS, oddness / 3)
            for stat in STATS
        },
        **{
            name: sample_value([factor], DOUBLES, oddness / 3)
            for name, factor in zip(WEAKNESSES, factors, strict=True)
        },
        capturing_rate=sample_value([3, 45, 255], [0, 999, LARGEST]),
        gender_male_ratio=sample_value([0.5, 0.875], DOUBLES),
        egg_steps=sample_value([5120, 5120, 2560], INTEGERS, 2 * oddness),
    )


def _corrupt_release(random: Random, release: list[dict]) -> list[dict]:
    """Return the release with dropped and modified rows, exact and conflicting duplicates, and null ids."""
    rows = [
        _mutate_row(random, row) if random.random() < 0.2 else row
        for row in release
        if random.random() > 0.05
    ]
    conflicting_rows = [_mutate_row(random, row) for row in random.sample(rows, 12)]
    return (
        rows
        + random.sample(rows, 12)
        + conflicting_rows
        + [_generate_creature(random, None) for _ in range(4)]
    )


def _mutate_row(random: Random, row: dict) -> dict:
    replacements = _generate_creature(random, row["id"], oddness=0.4)
    return row | {
        name: replacements[name] for name in random.sample(CREATURES.columns, 8)
    }


def _generate_csv_records(random: Random) -> list[dict]:
    def generate_fields() -> list[str]:
        row = _generate_creature(
            random,
            random.choice(
                [HOT_ID, random.randrange(100, 200), random.choice([*IDS, None])]
            ),
            0.05,
        )
        return [format_csv_line([value]) for value in row.values()]

    def make_line_with_field(field: str, index: int) -> str:
        fields = [
            format_csv_line([value])
            for value in make_creature(random.randrange(200, 400)).values()
        ]
        return ",".join([*fields[:index], field, *fields[index + 1 :]])

    def generate_lines(count: int, transform=list) -> list[str]:
        return [",".join(transform(generate_fields())) for _ in range(count)]

    well_formed_lines = generate_lines(120)
    corrupted_lines = [
        make_line_with_field(field, index)
        for field in BAD_FIELDS
        for index in (0, 1, 3, 5, 9, 20)
    ]
    records = make_csv_records(
        {
            "sound.csv": [HEADER, *well_formed_lines, "," * 41],
            "again.csv": [HEADER.lower(), *well_formed_lines[:20]],
            "damaged.csv": [
                HEADER,
                *corrupted_lines,
                "",
                HEADER,
                well_formed_lines[0][:40],
                well_formed_lines[1] + ",",
                '"',
            ],
            "header_only.csv": [HEADER],
            "resent.csv": [HEADER, *well_formed_lines[:20]],
            "reordered.csv": [HEADER, *reversed(well_formed_lines[:20])],
            "wider.csv": [
                HEADER + ',Region,,REGION,"A,b",ID',
                *generate_lines(20, lambda fields: fields + fields[10:15]),
            ],
            "moved.csv": [
                ",".join(HEADER.split(",")[:0:-1]),
                *generate_lines(20, lambda fields: fields[:0:-1]),
            ],
            "padded_header.csv": [
                HEADER.replace("NAME", " NAME").replace("K", "\N{KELVIN SIGN}"),
                *generate_lines(5),
            ],
            "broken_header.csv": ['"' + HEADER, *generate_lines(5)],
            "blank_header.csv": ["", "", "lonely"],
            "no_header.csv": generate_lines(5),
        }
    )
    second_header = make_csv_records({"again.csv": ["id,name"]}, first_id=10_000)
    return [
        row
        for row in records
        if (row["file_name"], row["record_no"]) != ("no_header.csv", 1)
    ] + second_header


def _generate_changes(random: Random) -> list[dict]:
    """Generate change events spanning the end of European DST, with few enough states that many are no-ops."""
    states = [_generate_creature(random, None) for _ in range(60)]
    changes = []
    for change_id in range(-5, 500):
        id = random.choice(
            [HOT_ID, random.randrange(100, 200), random.choice([*IDS, None])]
        )
        event_hour = random.randrange(200) / 2
        received_hour = event_hour + random.choice([0, 0, 0.25, 0.5, 1, 30, 100, -2])
        state = random.choice(states[:3] if id == HOT_ID else states) | {"id": id}
        candidates = [
            make_change(change_id, state, event_hour, received_hour),
            delete(change_id, id, event_hour, received_hour),
        ]
        changes.append(
            random.choices([*candidates, candidates[0] | candidates[1]], [16, 3, 1])[0]
        )
    return changes + random.choices(changes, k=40) + [changes[9]] * 40


def _generate_assets(random: Random) -> list[dict]:
    return [
        {
            "asset_id": asset_id,
            "namespace_name": random.choice(["north", "south"]),
            "asset_name": random.choice(["profile", 'odd "name"', "100%"]),
            "kind": random.choice(["file", "view", "table"]),
            "owner_team": random.choice(["team:data", None]),
            "domain_tag": (
                random.choice(["catalogue"] * 5 + ["Catalogue", None])
                if asset_id != HOT_ID
                else "catalogue"
            ),
            "pii_tag": random.choice(
                ["false"] * 20 + ["true", "True", " true", "False", None]
            ),
        }
        for asset_id in IDS
        if asset_id == HOT_ID or random.random() < 0.9
    ]


def _generate_dependencies(random: Random) -> list[dict]:
    """Generate dependency edges with a long chain of shuffled ids, a hub, shortcuts, a cycle and a self-loop."""
    shuffled_ids = random.sample(IDS, len(IDS))
    edges = [(shuffled_ids[index], shuffled_ids[index + 1]) for index in range(35)]
    edges += [(shuffled_ids[20], downstream) for downstream in shuffled_ids[60:120]]
    edges += [
        tuple(
            shuffled_ids[index]
            for index in sorted(random.sample(range(30, len(shuffled_ids)), 2))
        )
        for _ in range(80)
    ]
    edges += [
        (shuffled_ids[110], shuffled_ids[130]),
        (shuffled_ids[130], shuffled_ids[110]),
        (shuffled_ids[115], shuffled_ids[115]),
    ]
    return [
        {"asset_id": downstream, "upstream_id": upstream}
        for upstream, downstream in edges + edges[:10]
    ]


def _generate_asset_runs(random: Random) -> list[dict]:
    def generate_schema_field() -> dict | None:
        field = {
            "column_name": random.choice(COLUMN_NAMES),
            "dtype": random.choice(DTYPES),
        }
        return field if random.random() < 0.9 else None

    schemas = [
        [generate_schema_field() for _ in range(random.randrange(9))] for _ in range(40)
    ] + [None, [], [None]]
    attempts = []
    for event_id in range(900):
        asset_id = random.choice([HOT_ID, random.choice(IDS), random.choice(IDS)])
        schema = random.choice(Random(asset_id).sample(schemas, 3))
        hour = random.randrange(400 if asset_id == HOT_ID else 24) / 2
        attempts.append(
            make_asset_run(
                event_id,
                asset_id,
                hour,
                None,
                run_id=int(hour),
                finished_at=hours_after_start(
                    hour + random.choice([0, 0.01, 0.5, 2, -1])
                ),
                status=random.choice(["success"] * 12 + ["failure", "Success"]),
                row_count=random.choice(
                    [0, 75, 100, 100, 125, 126, 200, -1, None, LARGEST]
                ),
                column_schema=schema
                and random.choice([schema, random.sample(schema, len(schema))]),
                error_text=random.choice(
                    [None, "", "timed out\n  in task 0", "\nno headline"]
                ),
            )
        )
    return attempts
