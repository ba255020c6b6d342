"""Generate a small test warehouse in which nearly every row is an edge case.

All names, national IDs, phone numbers and malformed listing lines are synthetic.
Values are sampled from small pools so that ties, shared identifiers and cycles are common.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from random import Random

from pyspark.sql.types import ArrayType, FloatType

from lakegauge.functions.listing import NUMERIC_KEYS
from lakegauge.queries.warehouse import PROJECT_TABLES, SHARED_PROJECT
from lakegauge.schemas import BIGINT, DOUBLE, INPUT_SCHEMAS, TEXT, schema
from tests.tables import write_table

NAN, INF = math.nan, math.inf
EMBEDDINGS_SCHEMA = schema(vec_id=BIGINT, embedding=ArrayType(FloatType()))
SECONDS_PER_DAY = 86400

TABLES = [
    *product(["default"], PROJECT_TABLES["default"]),
    *product(
        ["ods", "ODS", ""], ["a_d", "a_D", "a_d ", "b_w", "c_q", "表_m", "", "x:y"]
    ),
    ("shared", "region"),
    ("shared", "gone"),
    ("lone", "only_d"),
]
NUMERIC_STRINGS = ["0", "7", "007", "1709251200999", "9" * 15, "9" * 19]
NUMERIC_STRINGS += ["-1", "1.2E7", "", " 5", "5\n", "５"]
COLUMN_LISTS = [
    "struct columns { i64 id, decimal(10,2) fee}",
    "struct columns { i32 id, string id, map<string,struct<n:i32, amt:decimal(18,4)>> fee}",
    "struct columns { decimal(10, 2)  fee,, ,lonely, i64 ID, i64 id }",
    "struct columns { }",
    "struct columns { i64 cut, decimal(10",
    "i64 id}",
    "",
]
PERSON_KEYS = [
    *(f"01{a}00019900101{b}00{c}" for a, b, c in product("12", "345", "7Xx")),
    *(f"{n:017d}9" for n in range(1111, 23331, 1111)),
    *["0" * 18] * 12,
    *[
        None,
        None,
        "",
        " ",
        "N/A",
        "000",
        "0" * 17 + "1",
        "1234",
        " 011000199001013007 ",
    ],
    *[
        "０" * 17 + "１",
        "011000199001013007\n",
        "01100019900101300😀",
        "01100019900101300￮",
    ],
]
PHONES = [None, None, "", " ", "N/A", "000", *(f"1380000{n:04d}" for n in range(60))]
NAMES = [None, "", " ", "N/A", "é", "é", "Wei", "wei", "李", "😀", "￮", "长" * 1200]


def write_edge_case_warehouse(output_dir: Path, seed: int) -> None:
    """Write all input tables, including multi-file tables with duplicate rows in random order."""
    rng = Random(seed)
    tables = {
        "catalog_lines": _make_listing_rows(rng),
        "table_props": _make_property_rows(rng),
        "table_meta": _metadata(rng),
        "table_counts": _counts(rng),
        "table_scores": _make_score_rows(rng),
        "person_staging": _staging(rng),
        "person_master": _make_master_rows(rng),
        "checkups_d": _make_checkup_rows(rng),
        "corps_m": _make_corp_rows(rng),
    }
    for name, rows in tables.items():
        rows = rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * 20
        rng.shuffle(rows)
        for part in range(2):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            write_table(path, INPUT_SCHEMAS[name], rows[part::2])
    clinics = [
        (1, "North", "Hill", 1, date(1999, 1, 1)),
        (2, "North", None, None, None),
    ]
    write_table(output_dir / "clinics.parquet", INPUT_SCHEMAS["clinics"], clinics)
    for i, name in enumerate(PROJECT_TABLES[SHARED_PROJECT]):
        rows = [
            _make_random_row(rng, [1, None], NAMES, [0.0, -0.0, NAN])
            for _ in range(i * 4)
        ]
        write_table(
            output_dir / f"{name}.parquet",
            schema(id=BIGINT, text=TEXT, number=DOUBLE),
            rows,
        )
    elements = [None, NAN, -INF, -0.0, 0.0, -0.125, 0.125, 0.1, 0.1, 7.0]
    vectors = [None, *(rng.choices(elements, k=rng.randrange(5)) for _ in range(40))]
    write_table(
        output_dir / "embeddings.parquet", EMBEDDINGS_SCHEMA, list(enumerate(vectors))
    )


def _make_random_row(rng: Random, *choices: Sequence) -> tuple:
    return tuple(rng.choice(values) for values in choices)


def _sample_table_days(
    rng: Random, start_date: date, num_days: int
) -> list[tuple[tuple[str, str], date]]:
    sample_rates = {table: rng.choice([1, 0.9, 0.9, 0.5, 0.05]) for table in TABLES}
    table_days = product(TABLES, (start_date + timedelta(n) for n in range(num_days)))
    return [
        (table, day) for table, day in table_days if rng.random() < sample_rates[table]
    ]


def _make_listing_rows(rng: Random) -> list[tuple]:
    rows = []
    projects = sorted({project for project, _ in TABLES})
    for project, day in product(projects, (date(2024, 3, 1), date(2024, 3, 2))):
        table_names = [
            name for table_project, name in TABLES if table_project == project
        ]
        lines = ["owner:before any block", "no colon"]
        for name in table_names + rng.sample(table_names, 1):
            lines += [f"tableName:{name}", *_make_listing_block(rng), ""]
        line_no = -9000
        for line in lines:
            line_no += rng.choice([1, 1, 1, 3, 5000, 100_000])
            rows.append((project, day, line_no, line))
    return rows


def _make_listing_block(rng: Random) -> list[str | None]:
    is_malformed = rng.random() < 0.7
    lines = [
        f"owner:{rng.choice(['ann', 'Ann', '', 'a:b', 'bo::'])}",
        "location:hdfs://host.invalid:8020/t",
        "inputformat:in",
        "outputformat:out",
        f"columns:{rng.choice(COLUMN_LISTS[:3] + COLUMN_LISTS)}",
        f"partitioned:{rng.choice(['true', 'false'])}",
        f"partitionColumns:{rng.choice(COLUMN_LISTS)}",
        *(
            f"{key}:{rng.choice(NUMERIC_STRINGS[: 12 if is_malformed else 4])}"
            for key in NUMERIC_KEYS
        ),
    ]
    if not is_malformed:
        return lines
    noise_lines = [
        None,
        "  ",
        ":",
        "owner",
        "Owner:x",
        " tableName:x",
        "owner:zed",
        "totalFileSize:12",
    ]
    return [line for line in lines if rng.random() < 0.85] + rng.sample(noise_lines, 2)


def _make_property_rows(rng: Random) -> list[tuple]:
    keys = [
        "numRows",
        "numrows",
        "numFiles",
        "totalSize",
        "transient_lastDdlTime",
        "comment",
    ]
    rows = [
        (*t, key, rng.choice([None, *NUMERIC_STRINGS]))
        for t, key in product(TABLES, keys)
    ]
    rows += [
        (*t, "EXTERNAL", rng.choice(["TRUE", "true", "true ", "no", None]))
        for t in TABLES
    ]
    return rng.sample(rows, len(rows) // 2)


def _metadata(rng: Random) -> list[tuple]:
    rows = []
    for table, day in _sample_table_days(rng, date(2024, 2, 1), 29):
        day_start = (day - date(1970, 1, 1)).days * SECONDS_PER_DAY
        timestamps = [
            day_start - n * SECONDS_PER_DAY - s
            for n in (-7, 1, 7, 31, 91)
            for s in (-1, 0, 1)
        ]
        timestamps += [None, None, 0, -5, day_start * 1000, 1]
        metadata = _make_random_row(
            rng,
            ["ann"] * 6 + ["Ann", "", None],
            ["true"] * 8 + [None],
            [3] * 6 + [0, None, 2**31 - 1],
            [1, 2**31 - 1, None],
            [0, 10, 2**45, None],
            timestamps[-9:],
            timestamps,
            [10, 20, 30, 50, 80],
        )
        rows.append((*table, *metadata, day))
    return rows


def _counts(rng: Random) -> list[tuple]:
    count_pools = [[7], [0], [2**62 + 1], [100, 100, 100, 50, 49, 150, 151]]
    count_pools += [[-5, 5], [7, -(2**31), 2**40]]
    pool_by_table = {
        table: count_pools[n % len(count_pools)] for n, table in enumerate(TABLES)
    }
    return [
        (
            *table,
            *_make_random_row(
                rng, pool_by_table[table], [0, 7, 100, -1], [0, 21, 22, 2**40, -1]
            ),
            day,
        )
        for table, day in _sample_table_days(rng, date(2024, 1, 1), 62)
    ]


def _make_score_rows(rng: Random) -> list[tuple]:
    valid_scores = [0.0, 0.0, 1.0, 1.0, 0.25, 0.3, 0.8]
    all_scores = [*valid_scores, -0.0, -0.5, 2.5, NAN, INF, -INF]
    rows = [
        (
            *table,
            *_make_random_row(
                rng, all_scores, valid_scores, all_scores, [*all_scores, None]
            ),
            day,
        )
        for table, day in _sample_table_days(rng, date(2023, 12, 21), 11)
    ]
    rows += [(*table, 0.0, 1.0, 0.5, 1.0, date(2023, 12, 20)) for table in TABLES]
    rows += [(*table, 0.1, 0.7, 0.3, 1.0, date(2023, 12, 19)) for table in TABLES]
    return [*rows, (*TABLES[0], 0.1, 0.2, 0.3, 1.0, date(2023, 12, 18))]


def _make_person_row(rng: Random, keys: Sequence[str | None]) -> tuple:
    document_ids = (
        [None] * 400 + ["", "N/A", "00"] * 20 + [f"D{n}" for n in range(1, 120)]
    )
    return _make_random_row(
        rng,
        keys,
        PHONES,
        PHONES,
        NAMES,
        NAMES,
        document_ids,
        document_ids,
        document_ids,
    )


def _staging(rng: Random) -> list[tuple]:
    # 02:30 on 2023-03-12 falls in New York's daylight saving time gap.
    timestamps = [
        None,
        datetime(2023, 3, 12, 2, 30),
        datetime(2024, 2, 25, 23, 59, 59, 999_999),
    ]
    timestamps += [datetime(2024, 2, day, 8) for day in (1, 26, 29)]
    load_dates = [date(2024, 2, 25) + timedelta(n) for n in (0, 1, 2, 4, 6)]
    return [
        (
            n - 10,
            *_make_person_row(rng, PERSON_KEYS),
            *_make_random_row(rng, ["desk", "Desk", ""], timestamps, load_dates),
        )
        for n in range(400)
    ]


def _make_master_rows(rng: Random) -> list[tuple]:
    keys = [*rng.sample(PERSON_KEYS, len(PERSON_KEYS) // 2), None, ""]
    oneids = [*map(str, range(5, 60)), "0099", "L-500", "", "9" * 18, "1" + "0" * 18]
    person_rows = [
        (*_make_person_row(rng, keys), rng.choice(oneids)) for _ in range(60)
    ]
    previous_snapshot = [(*row, date(2024, 2, 17)) for row in person_rows[:50]]
    renamed_rows = [(*row[:3], "renamed", *row[4:]) for row in person_rows[5:12]]
    return previous_snapshot + [
        (*row, date(2024, 2, 24)) for row in renamed_rows + person_rows[12:]
    ]


def _make_checkup_rows(rng: Random) -> list[tuple]:
    choices = (
        [1, 1, 2, 3, None],
        [None, "", "00", *(f"D{n}" for n in range(1, 120))],
        [None, datetime(2024, 2, 1, 8, 0, 0, 1)],
        [None, 0, 17, 18, 45, 64, 65, 200],
        [None, NAN, 150.0, 169.9, 170.0],
        [None, -INF, 0.0, -0.0, 50.0, 79.5, 80.0, 900.0],
        [None, 89, 90, 120, 139, 140],
        [None, NAN, INF, -1.0, 3.9, 4.0, 5.5, 6.1, 7.0, 11.1, 30.0],
        [3, 3, None],
        [None, Decimal("1.50")],
        [None, [], [None], ["a", None], [None, "a"]],
        [None, {"model": None, "calibrated": None}, {"model": "", "calibrated": True}],
        NAMES,
        [None, "", " ", "low", "low", "Low", "high"],
        [date(2024, 2, 1), date(2024, 2, 22), date(2024, 2, 23)],
    )
    return [(n, *_make_random_row(rng, *choices)) for n in range(300)]


def _make_corp_rows(rng: Random) -> list[tuple]:
    founding_dates = [
        None,
        "",
        " ",
        "2024-02-29",
        "2023-02-29",
        "2024-3-1",
        "2024/03/01",
        "0000-01-01",
    ]
    founding_dates += ["0001-01-01", "1582-10-10", "9999-12-31"]
    founding_dates += ["2024-03-01 ", "2024-03-01\n", "２０２４-03-01"]
    rows = [
        (
            *_make_random_row(rng, range(20), NAMES, PERSON_KEYS),
            None,
            "",
            rng.choice(founding_dates),
            None,
            1,
        )
        for _ in range(60)
    ]
    return [
        (*row, revenue, True, "", None)
        for row in rows
        for revenue in (0.0, -0.0, NAN, -NAN)
    ]
