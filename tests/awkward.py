"""Small synthetic test tables in which edge cases are frequent.

Values are sampled from very small pools to produce duplicate keys, tied timestamps, orphaned foreign keys
and nulls in any column.
"""

import datetime
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from docforge.sources.schemas import TAG_COLUMN
from tests.support import at, day

ROW_COUNTS = {
    "courses": 90,
    "course_tags": 260,
    "role_categories": 9,
    "role_sub_categories": 22,
    "role_paths": 90,
    "course_changes": 30,
    "tag_changes": 60,
    "role_path_changes": 45,
    "nation": 4,
    "customer": 12,
    "orders": 25,
    "lineitem": 60,
    "role_category_changes": 3,
    "role_sub_category_changes": 8,
}
UNIQUE_KEYS = ("n_nationkey", "c_custkey", "o_orderkey")

# U+FF5E sorts below the emoji by code point, but above it in UTF-16.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a",
    "\t",
    'say "hi"\\',
    "a\nb\r\x00\x1f\u2028",
    "é",
    "e\u0301",
    "～",
    "😀",
    "null",
]
COURSE_IDS = [
    None,
    "",
    " ",
    "C1",
    "c1 ",
    "～",
    "😀",
    *(f"c{number}" for number in range(40)),
]
TAG_PATHS = [
    None,
    "",
    " > ",
    "Subject",
    "Subject > Tax",
    "subject>TAX",
    " Subject >> Tax > ",
    "Subject > Tax > Local",
    "Subject > Law",
    "Subject >\tLaw",
    "Skill > École",
    "Skill > école",
    "Skill > 😀",
    "Skill > ～",
    "Skill > Skill > Skill",
]
TIMES = [
    None,
    at("1969-12-31 23:59:59.500"),
    at("2023-06-01 10:00:00"),
    at("2023-06-01 10:00:00.000001"),
    at("2024-03-10 02:30:00.999999"),
    at("2024-11-03 01:30:00"),
    at("2024-11-30 23:59:59.999999"),
]
WATERMARK = at("2024-12-01 00:00:00")
DAYS = [
    None,
    *map(
        day,
        "0001-01-01 1900-01-01 2024-01-01 2024-06-29 2024-06-30 2024-07-01 9999-12-31".split(),
    ),
]
EVENT_NUMBERS = [
    None,
    0,
    10**37,
    *(
        bound + offset
        for bound in (2**31, -(2**31), 2**63, -(2**63))
        for offset in (-1, 0)
    ),
]
CHANGE_TIMES = [
    at("2024-11-03 03:50:00+00:00")
    + datetime.timedelta(minutes=minutes, microseconds=microseconds)
    for minutes in (0, 10, 20, 29, 40, 70)
    for microseconds in (0, 1)
]
VALUE_POOLS = {
    "training_object_id": COURSE_IDS + ["c0"] * 12,
    "training_version_relationship": [*COURSE_IDS, "unknown"] + [None] * 30,
    "training_description1": TEXTS + ["é" * 16383, "é" * 16383 + "x"],
    TAG_COLUMN: TAG_PATHS,
    "update_date": TIMES * 3 + [WATERMARK],
    "event_number": EVENT_NUMBERS,
    "job_role_category_id": [None, *range(5)],
    "job_role_sub_category_id": [None, -1, 2**40, *range(12)],
    "job_role_path_id": [None, -1, 2**40, *range(35)],
    "job_role_path_family_id": [None, -7, 0, 5, 2**63 - 1],
    "from_date": DAYS[:-1],
    "to_date": DAYS[3:] + [None, None],
    "c_nationkey": [None, *range(6)],
    "o_custkey": [None, *range(3, 15)],
    "l_orderkey": list(range(5, 30)),
}


def _get_value_pool(field: pa.Field) -> list:
    if field.name in VALUE_POOLS:
        return VALUE_POOLS[field.name]
    pools_by_type = [
        (pa.types.is_string, TEXTS),
        (pa.types.is_timestamp, TIMES),
        (pa.types.is_date, DAYS),
        (pa.types.is_boolean, [None, False, True]),
        (
            pa.types.is_decimal,
            [None, *map(Decimal, ["-1.00", "0.00", "0.10", "5.00", "99999999.99"])],
        ),
        (pa.types.is_floating, [None, 0.1, 1e7, float("nan"), float("-inf")]),
    ]
    return next(
        (pool for matches_type, pool in pools_by_type if matches_type(field.type)),
        [None, 1, 2, 10],
    )


def _row(schema: pa.Schema, row_id: int, rng: random.Random) -> dict:
    row = {
        field.name: (
            row_id if field.name in UNIQUE_KEYS else rng.choice(_get_value_pool(field))
        )
        for field in schema
    }
    if "change_id" in row:
        change_type = rng.choice(["upsert", "upsert", "delete", "DELETE"])
        row |= {
            "change_id": row_id,
            "changed_at": rng.choice(CHANGE_TIMES),
            "change_type": change_type,
        }
    return row


def write_table(
    folder: Path, table: str, rows: list[dict], like: str, file_name: str | None = None
) -> None:
    """Write rows atomically to a Parquet file, using the schema of the same table in the folder ``like``."""
    schema = pq.ParquetDataset(f"{like}/{table}.parquet").schema
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / "_unfinished")
    (folder / "_unfinished").rename(folder / (file_name or f"{table}.parquet"))


def write_edge_case_tables(folder: Path, like: str, seed: int = 1) -> str:
    rng = random.Random(seed)
    for table, row_count in ROW_COUNTS.items():
        schema = pq.ParquetDataset(f"{like}/{table}.parquet").schema
        rows = [_row(schema, row_id, rng) for row_id in range(row_count)]
        if schema.names[0] not in UNIQUE_KEYS:
            rows += rng.choices(rows, k=row_count // 6)
        rng.shuffle(rows)
        write_table(folder, table, rows, like)
    return str(folder)


def write_empty_tables(folder: Path, like: str) -> str:
    for table in ROW_COUNTS:
        write_table(folder, table, [], like)
    return str(folder)
