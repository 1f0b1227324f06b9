"""Build small input tables. All names, contact details and text are synthetic test data."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightmart.sources.schemas import SCHEMAS

at = datetime.fromisoformat

# Extraction time of the sample data.
SAMPLE_RUN_TIME = at("2024-01-16 06:00")


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def source_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the source table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def write_tables(source_dir: Path, **tables: list[dict]) -> Path:
    """Atomically append one Parquet file to each given table in the source directory."""
    for name, rows in tables.items():
        table_dir = source_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        temp_path = table_dir / "_draft"
        pq.write_table(source_table(name, rows), temp_path)
        temp_path.rename(table_dir / f"{file_index:03d}.parquet")
    return source_dir


def create_source(source_dir: Path, **tables: list[dict]) -> Path:
    """Write every source table, leaving unspecified tables empty."""
    return write_tables(source_dir, **{**dict.fromkeys(SCHEMAS, []), **tables})


_IDS = [-(2**63), -7, 0, 1, 2, 3, 5, 8, 2**53, 2**53 + 1, 2**63 - 1]
# Leave one ID unreferenced and include one orphaned foreign key.
_FOREIGN_IDS = [*_IDS[:-2], _IDS[-1], 404]

_BOUNDARY_TIMESTAMPS = [
    at("1969-12-31 23:30:00"),
    at("2023-03-12 02:00:00"),
    at("2023-11-05 01:00:00"),
    at("2024-01-01 00:00:00"),
    at("2024-01-02 00:00:00"),
    at("2024-01-09 00:00:00"),
    at("2024-01-13 12:00:00"),
    at("2024-01-14 06:00:00"),
    at("2024-01-15 00:00:00"),
    at("2024-01-15 06:00:00"),
    at("2024-01-16 00:00:00"),
    at("2024-01-17 00:00:00"),
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(minutes=-10),
    timedelta(minutes=30),
    timedelta(minutes=60, microseconds=1),
]

_TEXTS = [
    "",
    " ",
    "Dr. Zoë O'Example-2",
    "calm night\nsleep, sleep!",
    "work\x1cstress\x85deadline\xa0#12",
    "zero\u200bwidth\ufeff\u2028line",
    "睡眠 🌸",
    "cafe\u0301 ٣ night",
]

_VALUES_BY_COLUMN = {
    "activity": ["like", "view", "view"],
    "age": [-1, 0, 1, 19, 20, 120, 121, 999],
    "bank": ["", "north", "North "],
    "email": [
        "",
        " ",
        "a@x.example",
        " A@X.example ",
        "É@x.example",
        "é@x.example",
        "1234567",
    ],
    "gender": ["", "female", "Female", "male"],
    "payment_link": [
        "",
        "12",
        " 0012\t",
        "12.0",
        "-1.2E3",
        "12-34",
        "https://pay.example/1",
    ],
    "payment_status": [
        "settlement",
        "settlement",
        "settlement",
        "Settlement",
        "pending",
    ],
    "payment_type": ["card", "wallet"],
    "phone_number": ["", "-", "0", "123456", "123-4567", "+1 234 567", "7654321"],
    "rate": [0, 1, 3, 4, 5, 10],
    "specialist": ["Sleep Care (24h)", "sleep care (24h)", "Work Stress"],
    "status": [
        "done",
        "done",
        "active",
        "incoming",
        "settlement",
        "Done",
        "done ",
        "rejected",
    ],
}
_MOOD_DATES = [
    "",
    "2024-01-14T08:30:00",
    *(f"2024-01-{day:02d}" for day in range(6, 19)),
]
_VALUES_BY_TYPE = {
    "bigint": [-3, 0, 7, 40],
    "boolean": [True, True, False],
    "decimal(18,2)": list(
        map(Decimal, ["0", "-5.25", "0.01", "50", "9999999999999999.99"])
    ),
    "string": _TEXTS,
}
_EXTRA_RECORDS = {
    "moods": 150,
    "consultations": 150,
    "payments": 120,
    "ratings": 80,
    "posts": 20,
}


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all source tables by sampling from small sets of boundary values."""
    rng = random.Random(seed)

    def sample_value(column: str, data_type: str) -> object:
        if rng.random() < 0.1:
            return None
        if data_type == "timestamp_ntz":
            return rng.choice(_BOUNDARY_TIMESTAMPS) + rng.choice(_TIME_OFFSETS)
        if column.endswith("_id"):
            return 1 if rng.random() < 1 / 3 else rng.choice(_FOREIGN_IDS)
        if column == "date":
            return rng.choice(_MOOD_DATES)
        return rng.choice(_VALUES_BY_COLUMN.get(column) or _VALUES_BY_TYPE[data_type])

    def sample_activity(kind: str) -> str:
        return "like" if kind == "post" else rng.choice(_VALUES_BY_COLUMN["activity"])

    def generate_keys(name: str) -> list[dict]:
        if name == "engagements":
            kinds = rng.choices(
                ["article", "story", "music", "post"], [3, 1, 1, 1], k=900
            )
            return [{"kind": kind, "activity": sample_activity(kind)} for kind in kinds]
        if name == "publications":
            kinds = ("article", "story", "music")
            return [
                {"id": n, "kind": kind} for kind in kinds for n in rng.sample(_IDS, 9)
            ]
        return [
            {"id": n} for n in [*_IDS, *range(1000, 1000 + _EXTRA_RECORDS.get(name, 0))]
        ]

    tables = {}
    for name, schema in SCHEMAS.items():
        records = [
            {c.name: sample_value(c.name, c.dataType.simpleString()) for c in schema}
            | key
            for key in generate_keys(name)
        ]
        if name == "consultations":
            for record in records[1:6]:
                record.update(status="done", payment_status="settlement")
        rows = [
            record for record in records for _ in range(rng.choice([1, 1, 1, 2, 3]))
        ]
        rng.shuffle(rows)
        tables[name] = rows
    return tables
