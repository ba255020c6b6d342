"""Test built-in queries on small synthetic inputs against hand-calculated results.

Each example is named after the query it tests and returns the input tables and expected rows.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from lakegauge.queries import discover_queries
from lakegauge.schemas import INPUT_SCHEMAS
from lakegauge.sources.scratch import scratch_scope
from tests.compare import assert_same_rows
from tests.odd_warehouse import EMBEDDINGS_SCHEMA
from tests.tables import march, person, record, write_table

SCHEMAS = {**INPUT_SCHEMAS, "embeddings": EMBEDDINGS_SCHEMA}
LEAP_DAY = date(2024, 2, 29)
YEAR_END = date(2023, 12, 31)
WEEK_BEFORE = date(2023, 12, 24)
SECONDS_PER_DAY = 86_400
EXAMPLES = {}


def example(function):
    EXAMPLES[function.__name__] = function
    return function


def february(day):
    return date(2024, 2, 1) + timedelta(day - 1)


def to_epoch_seconds(day):
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def compute_stability_score(stddev, mean):
    return 2 / (1 + math.exp(stddev / mean))


def make_listing_rows(*lines, day=2):
    return [
        ("p", march(day), line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]


def counted(name, day, row_count, distinct_count=None, blank_count=0):
    return (
        "p",
        name,
        row_count,
        row_count if distinct_count is None else distinct_count,
        blank_count,
        day,
    )


def described(name, day=LEAP_DAY, age=None, **overrides):
    updated_at = (
        None if age is None else to_epoch_seconds(day) - round(age * SECONDS_PER_DAY)
    )
    defaults = {"project_name": "p", "table_name": name, "statis_date": day, "freq": 10}
    return defaults | {"last_update_time": updated_at} | overrides


def make_score_row(
    name, day=YEAR_END, blank=0.5, unique=0.5, stable=0.5, timely=1.0, project="p"
):
    return (project, name, blank, unique, stable, timely, day)


def make_checkup_row(check_id, **overrides):
    return {"check_id": check_id, "statis_date": march(1), **overrides}


@example
def metadata_harvest_legacy():
    lines = make_listing_rows(
        "tableName:fees_q",
        "owner:team:a",
        "columns:struct columns { i64 id, decimal(10,2) fee}",
        "partitioned:true",
        "partitionColumns:struct partition_columns { string day}",
        "totalNumberFiles:2",
        "totalFileSize:unknown",
        "lastUpdateTime:5999",
    )
    expected_row = ("p", "fees_q", "", "true", 3, 2, None, None, 5999, 80, march(2))
    return {"catalog_lines": lines}, [expected_row]


@example
def catalog_listing_audit():
    text_keys = "owner location inputformat outputformat columns partitioned partitionColumns".split()
    numeric_keys = (
        "totalNumberFiles totalFileSize maxFileSize minFileSize lastAccessTime".split()
    )
    common_lines = [f"{key}:" for key in text_keys] + [
        f"{key}:1" for key in numeric_keys
    ]
    invalid_lines = [
        "owner:again",
        "no colon",
        "colour:red",
        "maxFileSize:-1",
        None,
        "",
    ]
    lines = make_listing_rows(
        "early",
        "tableName:whole",
        *common_lines,
        "lastUpdateTime:1",
        "tableName:t",
        *common_lines,
        *invalid_lines,
    )
    return {"catalog_lines": lines * 2}, [
        ("p", march(2), 16, "t", ["lastUpdateTime"], 2, 2, 1)
    ]


@example
def catalog_columns():
    lines = make_listing_rows(
        "tableName:t",
        "partitionColumns:struct partition_columns { string day}",
        "columns:struct columns { map<string,int> tags, , bare}",
        "tableName:cut",
        "columns:struct columns { i64 id",
    )
    columns = [(1, "tags", "map<string,int>", False), (2, "bare", None, False)]
    columns.append((3, "day", "string", True))
    return {"catalog_lines": lines}, [
        ("p", "t", march(2), *column) for column in columns
    ]


@example
def listed_column_counts():
    column_lists = {
        "t": "{ i64 id, decimal(10,2) fee}",
        "none": "{ }",
        "cut": "{ i64 a, i64 b",
    }
    lines = [
        line
        for n, text in column_lists.items()
        for line in (f"tableName:{n}", f"columns:{text}")
    ]
    counts_by_table = {"t": (3, 2, 1), "none": (1, 0, 1), "cut": (2, None, None)}
    expected = [
        ("p", name, march(2), *counts) for name, counts in counts_by_table.items()
    ]
    return {"catalog_lines": make_listing_rows(*lines, "tableName:unlisted")}, expected


@example
def schema_changes():
    old = make_listing_rows(
        "tableName:t",
        "columns:{ i32 a, i32 b, i32 c}",
        "tableName:u",
        "columns:{",
        day=1,
    )
    new = make_listing_rows(
        "tableName:t",
        "columns:{ i32 c, i64 a, i8 a, i8 d}",
        "tableName:u",
        "columns:{x y}",
    )
    changes = [("a", "retyped", "i32", "i64"), ("b", "dropped", "i32", None)]
    changes.append(("d", "added", None, "i8"))
    return {"catalog_lines": old + new}, [("p", "t", *change) for change in changes]


@example
def table_properties():
    t_props = {
        "numRows": "12",
        "numFiles": "-1",
        "totalSize": "1.2E7",
        "EXTERNAL": "TRUE",
    }
    u_props = {
        "external": "true",
        "comment": "a\nb",
        "transient_lastDdlTime": "007",
        "x": None,
    }
    rows = [
        ("p", n, *pair)
        for n, props in (("t", t_props), ("u", u_props))
        for pair in props.items()
    ]
    return {"table_props": rows * 2}, [
        ("p", "t", 12, None, None, None, None, True, 4),
        ("p", "u", None, None, None, 7, "a\nb", False, 4),
    ]


@example
def metadata_history():
    owners = {1: "ann", 3: "ann", 4: None, 5: None, 6: "ann"}
    rows = [described("t", february(day), owner=owner) for day, owner in owners.items()]
    return {"table_meta": rows + rows[:1]}, [
        ("p", "t", 1, "ann", None, None, february(1), february(4), 2),
        ("p", "t", 2, None, None, None, february(4), february(6), 2),
        ("p", "t", 3, "ann", None, None, february(6), None, 1),
    ]


@example
def storage_rollup():
    rows = [
        described("t", owner=None, toal_num_files=1, total_fize_size=10),
        described("u", owner="", toal_num_files=2),
        described("t", project_name="q", owner="ann", total_fize_size=5),
    ]
    return {"table_meta": rows * 2}, [
        (LEAP_DAY, "owner", "p", "", 2, 1, 3, 10),
        (LEAP_DAY, "owner", "q", "ann", 1, 0, 0, 5),
        (LEAP_DAY, "project", "p", "", 2, 1, 3, 10),
        (LEAP_DAY, "project", "q", "", 1, 0, 0, 5),
        (LEAP_DAY, "all", "", "", 3, 1, 3, 15),
    ]


@example
def idle_tables():
    rows = [
        described("idle", age=91, owner="ann", total_fize_size=10, last_access_time=0),
        described("a_second_short", age=91 - 1 / SECONDS_PER_DAY, total_fize_size=30),
        described("read", age=200, last_access_time=to_epoch_seconds(LEAP_DAY)),
        described("unknown", last_access_time=0),
    ]
    expected_row = (
        "p",
        "idle",
        "ann",
        to_epoch_seconds(LEAP_DAY) - 91 * SECONDS_PER_DAY,
        91,
        10,
        0.25,
    )
    return {"table_meta": rows * 2}, [expected_row]


@example
def stale_statistics():
    catalog_counts = {"fresh": "5", "stale": "3", "vague": "-1", "gone": "9"}
    tables = {
        "table_props": [
            ("p", name, "numRows", count) for name, count in catalog_counts.items()
        ],
        "table_counts": [
            counted(name, february(28 + (name != "gone")), 5) for name in catalog_counts
        ],
    }
    return tables, [
        ("p", "fresh", 5, 5, 0, "fresh"),
        ("p", "stale", 5, 3, -2, "stale"),
        ("p", "vague", 5, None, None, "no_statistics"),
        ("p", "gone", None, 9, None, "not_counted"),
    ]


@example
def quality_scores_legacy():
    tables = {
        "table_counts": [counted("t", LEAP_DAY, 10, 8, 5), counted("t", march(2), 30)],
        "table_meta": [described("t", age=7, cols_cnt=2)],
    }
    return tables, [
        ("p", "t", 0.25, 0.8, compute_stability_score(10, 20), 0.9, LEAP_DAY)
    ]


@example
def source_quality_scores():
    staged = [
        record(1, "1", xm=" "),
        record(2, "1", 2),
        record(3, "1", 2),
        record(4, "1", 2, xm=""),
    ]
    return {"person_staging": staged}, [
        ("desk", march(1), 1, 1, 6, 6 / 8, 1.0, 1.0),
        ("desk", march(2), 3, 2, 21, 7 / 8, 2 / 3, compute_stability_score(1, 2)),
    ]


@example
def stability_by_period():
    row_counts = {february(22): 10, february(-1): 30, february(-2): 10, march(1): 30}
    return {
        "table_counts": [counted("t", day, count) for day, count in row_counts.items()]
    }, [
        ("p", "t", "week", 1, 10.0, 0.0, 1.0),
        ("p", "t", "month", 2, 20.0, 10.0, compute_stability_score(10, 20)),
        ("p", "t", "all", 4, 20.0, 10.0, compute_stability_score(10, 20)),
    ]


@example
def latest_indicators():
    counts = [
        counted("t", february(1), 1),
        counted("t", february(5), 7),
        counted("u", LEAP_DAY, 2),
    ]
    metadata = [described("t", february(day), owner="ann") for day in (1, 6)]
    metadata += [described("t", february(4), cols_cnt=3), described("uncounted")]
    return {"table_counts": counts, "table_meta": metadata}, [
        ("p", "t", february(5), 7, 7, 0, february(4), None, 3, None, 10),
        ("p", "u", LEAP_DAY, 2, 2, 0, None, None, None, None, None),
    ]


@example
def timeliness_matrix():
    ages = [-1, 1, 7, 7.5, 30.5, 31, 91, None]
    return {"table_meta": [described(str(age), age=age, freq=20) for age in ages]}, [
        (LEAP_DAY, 20, 10, 2, 0, 2 / 8, 1.1),
        (LEAP_DAY, 20, 20, 1, 0, 1 / 8, 1.0),
        (LEAP_DAY, 20, 30, 2, 0, 2 / 8, 0.9),
        (LEAP_DAY, 20, 50, 1, 0, 1 / 8, 0.7),
        (LEAP_DAY, 20, 80, 2, 1, 2 / 8, 0.4),
    ]


@example
def overdue_streaks():
    ages = {1: 2, 2: None, 5: 6, 6: 1, 7: 1.5, 8: None}
    return {
        "table_meta": [described("t", february(day), age) for day, age in ages.items()]
    }, [
        ("p", "t", february(1), february(5), 2, 6.0, False),
        ("p", "t", february(7), february(7), 1, 1.5, True),
    ]


@example
def row_count_anomalies():
    rows = [
        counted("young", february(day), 100 if day < 7 else 1) for day in range(1, 8)
    ]
    for last_count in (49, 50, 150, 151):
        rows += [
            counted(str(last_count), february(day), 100 if day < 8 else last_count)
            for day in range(1, 9)
        ]
    return {"table_counts": rows}, [
        ("p", "49", february(8), 49, 7, 100.0, "drop"),
        ("p", "151", february(8), 151, 7, 100.0, "surge"),
    ]


@example
def row_count_forecast():
    rows = [
        counted("t", february(day), n)
        for day, n in {0: 999, 2: -5, 29: 0, 30: 3, 31: 3}.items()
    ]
    rows += [
        counted("flat", march(1), 7),
        counted("flat", march(2), 7),
        counted("new", march(2), 1),
    ]
    return {"table_counts": rows}, [
        ("p", "t", 3, 1.5, 14.0, 0.75),
        ("p", "flat", 2, 0.0, 7.0, None),
    ]


@example
def scoring_gaps():
    tables = {
        "table_counts": [counted("t", february(day), 1) for day in (0, 2, 3)],
        "table_meta": [described("t", february(day)) for day in (3, 5)],
    }
    missing_by_day = {2: "metadata", 4: "both", 5: "counts"}
    return tables, [
        ("p", "t", february(day), missing) for day, missing in missing_by_day.items()
    ]


@example
def project_quality_summary():
    counts = [counted("t", LEAP_DAY, 10, 5, 10), counted("u", LEAP_DAY, 30)]
    counts += [counted("v", LEAP_DAY, 0), counted("v", february(1), 4, -1)]
    metadata = [described(row[1], row[-1], cols_cnt=2) for row in counts]
    return {"table_counts": counts, "table_meta": metadata}, [
        ("p", LEAP_DAY, 3, 2, 0.25, 0.75, 10 / 80, 35 / 40),
        ("p", february(1), 1, 0, None, None, None, None),
    ]


@example
def score_drops():
    rows = [
        make_score_row("t", february(1)),
        make_score_row(
            "t", february(2), blank=0.75, unique=0.46, stable=math.nan, timely=None
        ),
        make_score_row("t", february(9), blank=0.25, unique=0.42, stable=0.25),
    ]
    return {"table_scores": rows}, [
        ("p", "t", "null_score", february(2), february(1), 0.5, 0.75, 0.25),
        ("p", "t", "stab_score", february(9), february(1), 0.5, 0.25, 0.25),
    ]


@example
def asset_value_four_scores():
    rows = [
        make_score_row("t", blank=0.1, unique=0.9, stable=0.1),
        make_score_row("u"),
        make_score_row("v", timely=None),
    ]
    return {"table_scores": rows}, [
        ("p", "t", YEAR_END, 2 / 3),
        ("p", "u", YEAR_END, 1 / 3),
    ]


@example
def score_shares():
    rows = [
        make_score_row("t", blank=0.0, unique=1.5, stable=math.nan),
        make_score_row("u", blank=-1.0),
    ]
    shares = [
        ("p", "t", YEAR_END, 0.0, 0.0, 0.75),
        ("p", "u", YEAR_END, 0.0, 1.0, 0.25),
    ]
    return {"table_scores": rows * 2}, shares


@example
def top_assets():
    # Uniqueness is the only score that varies between tables, so it gets all the weight.
    rows = [make_score_row(name, unique=0.25) for name in "abcdefghijkl"] + [
        make_score_row("z", unique=1.0)
    ]
    tied_rows = [
        ("p", rank, name, 0.25, 1 / 16) for rank, name in enumerate("abcdefghi", 2)
    ]
    tables = {"table_scores": [*rows, make_score_row("t", unique=0.0, project="q")]}
    return tables, [("p", 1, "z", 1.0, 0.25), *tied_rows, ("q", 1, "t", 0.0, 0.0)]


@example
def value_rank_moves():
    old_scores = {"t": 0.75, "u": 0.75, "v": 0.25}
    new_scores = {"t": 0.25, "v": 1.0, "w": 0.5}
    rows = [
        make_score_row(name, WEEK_BEFORE, unique=score)
        for name, score in old_scores.items()
    ]
    rows += [make_score_row(name, unique=score) for name, score in new_scores.items()]
    return {"table_scores": rows}, [
        ("p", "t", 0.75, 0.25, 1, 3, -2),
        ("p", "u", 0.75, None, 1, None, None),
        ("p", "v", 0.25, 1.0, 3, 1, 2),
        ("p", "w", None, 0.5, None, 2, None),
    ]


@example
def owner_value_report():
    # All tables have the same null and stability scores, so asset value equals uniqueness.
    lines = make_listing_rows(
        *("tableName:t_d", "owner:ann", "columns:{ i8 a}", "totalFileSize:7"),
        *("tableName:u", "owner:ann", "columns:{ i8 a}"),
        *("tableName:v", "columns:{ i8 a}", "tableName:uncounted", "owner:bo"),
    )
    counts = [
        counted(name, march(2), 4, n, 1) for name, n in (("t_d", 4), ("u", 2), ("v", 1))
    ]
    expected = [("ann", 2, 7, 1, 1.5, 0.6), ("", 1, 0, 0, 0.25, 0.1)]
    return {"catalog_lines": lines, "table_counts": counts}, expected


@example
def identity_assign_ids():
    master = [
        person("11", "9"),
        person("22", "L-99"),
        person("33", "041", statis_date=february(1)),
    ]
    staged = [
        record(1, "11"),
        record(2, "33"),
        record(3, "33"),
        record(4, " "),
        record(5, ""),
    ]
    return {"person_master": master, "person_staging": staged * 2}, [
        (" ", "42", 1),
        ("33", "43", 2),
    ]


@example
def identity_changes():
    master = [person("11", "7", xm="Ann", sjhm="1", hzhm="", jkkh="c", cyxm="same")]
    latest = record(1, "11", hour=5, xm="", sjhm="2", hzhm="P", cyxm="same")
    staged = [
        latest,
        record(2, "11", hour=None, jkkh="other"),
        record(3, "22", xm="New"),
    ]
    changes = [
        ("xm", "Ann", "", "emptied"),
        ("sjhm", "1", "2", "replaced"),
        ("hzhm", "", "P", "filled"),
    ]
    expected = [("11", "7", *change, 1, "desk") for change in changes]
    return {"person_master": master, "person_staging": staged}, expected


@example
def identity_snapshot_diff():
    old_ids = [
        ("same", "1"),
        ("lost", "2"),
        ("moved", "9"),
        ("moved", "10"),
        ("named", "4"),
        ("", "5"),
    ]
    rows = [person(key, oneid, statis_date=february(17)) for key, oneid in old_ids]
    rows += [
        person("same", "1"),
        person("moved", "9"),
        person("named", "4", xm=""),
        person("new", "6"),
    ]
    return {"person_master": rows + rows[:1]}, [
        ("lost", "lost", ["2"], []),
        ("moved", "renumbered", ["10", "9"], ["9"]),
        ("named", "updated", ["4"], ["4"]),
        ("new", "added", [], ["6"]),
    ]


@example
def identity_keyless_match():
    master = [
        person("11", "1", hzhm="P1", jkkh="C9", jkdabh="R1"),
        person("22", "2", jkkh="C9"),
    ]
    master.append(person("33", "3", hzhm="000", jkdabh="R3"))
    staged = [
        record(1, None, jkkh="C9", jkdabh="R1"),
        record(2, "N/A", hzhm="P1", jkdabh="R3"),
        record(3, "000", hzhm="000", jkkh="P1"),
        record(4, "44", hzhm="P1"),
    ]
    expected = [
        (1, "matched", "1", "jkdabh"),
        (2, "conflict", None, None),
        (3, "unmatched", None, None),
    ]
    return {"person_master": master, "person_staging": staged}, expected


@example
def identity_near_duplicates():
    master_key, prefix = "1" * 17 + "X", "1" * 16
    master = [person(master_key, "1", xm="Ann"), person(f"{prefix}5X", "2", xm="")]
    keys = [f"{prefix}1x", f"2{prefix}X", f"2{prefix}2", f"{prefix}X", f"{prefix}5X"]
    staged = [record(n, key, xm="Ann" if n else "ann") for n, key in enumerate(keys)]
    expected = [(keys[0], master_key, 18, False), (keys[1], master_key, 1, True)]
    return {"person_master": master, "person_staging": staged}, expected


@example
def identity_resolution_run():
    ann_key, bo_key, new_key = (digit * 17 + "X" for digit in "123")
    master = [
        person(ann_key, "7", xm="Ann", hzhm="P1"),
        person(bo_key, "7", xm="Bo"),
        person(None, "8"),
    ]
    staged = [
        record(1, ann_key, sjhm="5"),
        record(2, f" {bo_key.lower()}"),
        record(3, new_key, jkkh="C3"),
        record(4, "123", jkkh="C3", xm="ignored"),
        record(5, None, jkkh="C3", hzhm="P1"),
        record(6, "0" * 18),
    ]
    return {"person_master": master, "person_staging": staged * 2}, [
        (1, "desk", "valid", "known", ann_key, "Ann", "5", "7", "7"),
        (2, "desk", "repaired", "known", bo_key, "Bo", None, "9", None),
        (3, "desk", "valid", "new", new_key, None, None, "10", None),
        (4, "desk", "malformed", "matched", new_key, None, None, "10", None),
        (5, "desk", "missing", "conflict", *[None] * 5),
        (6, "desk", "placeholder", "unmatched", *[None] * 5),
    ]


@example
def person_overview():
    noon = datetime(2024, 3, 1, 12)
    master = [
        person("11", "1", jkkh="C1"),
        person("12", "1", jkkh="C9"),
        person("00", "2", jkkh="C9"),
    ]
    staged = [
        record(1, "11"),
        record(2, "11", source_system="app"),
        record(3, "12"),
        record(4, "00"),
    ]
    checkups = [
        make_checkup_row(
            1, jkkh="C1", checked_at=noon, fee=Decimal("1.50"), risk_class="low"
        ),
        make_checkup_row(2, jkkh="C1", checked_at=noon),
        make_checkup_row(3, jkkh="C1", fee=Decimal("2.25"), risk_class="high"),
        make_checkup_row(4, jkkh="C9", fee=Decimal("9.00")),
    ]
    corps = [{"corp_id": 5, "rep_jmsfzh": key} for key in ("11", "12", "00")]
    tables = {"person_master": master, "person_staging": staged * 2}
    return tables | {"checkups_d": checkups * 2, "corps_m": corps}, [
        ("1", 3, ["app", "desk"], 3, Decimal("3.75"), noon, None, 1),
        ("2", 0, [], 0, Decimal("0.00"), None, None, 0),
    ]


@example
def column_links():
    long_name = "x" * 300
    clinics = [(7, long_name), (8, long_name + "y"), (9, "")]
    corps = [
        {"corp_id": n, "corp_name": name}
        for n, name in ((7, "8"), (7, ""), (1, long_name))
    ]
    return {"clinics": clinics, "corps_m": corps}, [
        ("clinics", "clinic_id", "corps_m", "corp_id", 3, 1, 1 / 3, 3, 2),
        ("corps_m", "corp_id", "clinics", "clinic_id", 2, 1, 1 / 2, 3, 1),
        ("clinics", "clinic_name", "corps_m", "corp_name", 2, 1, 1 / 2, 2, 1),
        ("corps_m", "corp_name", "clinics", "clinic_name", 2, 1, 1 / 2, 2, 1),
    ]


@example
def column_entropy():
    staged = [record(n, key, xm=" ", sjhm="") for n, key in enumerate("bbaacdef")]
    blank_stats = [
        (name, 0, 0, 0.0, None, 0)
        for name in "sjhm cysjhm cyxm hzhm jkkh jkdabh".split()
    ]
    populated_stats = [("jmsfzh", 8, 6, 2.5, "a", 2), ("xm", 8, 1, 0.0, " ", 8)]
    return {"person_staging": staged}, populated_stats + blank_stats


@example
def class_entropy():
    labels = [
        (1, "low"),
        (1, "low"),
        (1, "Low"),
        (1, "high"),
        (1, ""),
        (2, "low"),
        (None, "low"),
    ]
    checkups = [
        make_checkup_row(n, clinic_id=clinic, risk_class=risk)
        for n, (clinic, risk) in enumerate(labels)
    ]
    tables = {"checkups_d": checkups, "clinics": [(1, "Central", "north")]}
    return tables, [(1, "north", 4, 3, 1.5), (2, None, 1, 1, 0.0)]


@example
def information_gain():
    rows = [
        (17, None, "low"),
        (17, 5.0, "low"),
        (18, math.nan, "high"),
        (18, 7.0, "high"),
    ]
    checkups = [
        make_checkup_row(n, age=a, glucose=g, risk_class=risk)
        for n, (a, g, risk) in enumerate(rows)
    ]
    zero_gain = [
        (name, 1, 1.0, 1.0, 0.0) for name in ("height_cm", "weight_kg", "systolic")
    ]
    positive_gain = [("age", 2, 1.0, 0.0, 1.0), ("glucose", 3, 1.0, 0.5, 0.5)]
    return {
        "checkups_d": [*checkups, make_checkup_row(9, age=70)]
    }, positive_gain + zero_gain


@example
def feature_entropy_index():
    # Glucose falls in one bin and blood pressure is constant, so only age and weight contribute.
    rows = [(20, 90.0, 4.0), (60, 50.0, 6.0), (60, 90.0, 5.0), (99, 99.0, math.nan)]
    checkups = [
        make_checkup_row(n, age=age, weight_kg=weight, systolic=120, glucose=glucose)
        for n, (age, weight, glucose) in enumerate(rows)
    ]
    return {"checkups_d": checkups + checkups[:1]}, [(0, 0.5), (1, 0.5), (2, 1.0)]


EMBEDDING_ROWS = [(1, [-0.125, 0.5, math.nan]), (2, [-0.0, 0.125]), (3, []), (4, None)]


@example
def list_position_weights():
    expected = [
        (0, [0, 1, 1, 0], 1.0, 0.2),
        (1, [0, 0, 0, 2], 0.0, 0.4),
        (2, [0] * 4, 0.0, 0.4),
    ]
    return {"embeddings": EMBEDDING_ROWS}, expected


@example
def list_entropy_weighting():
    expected = [
        (1, [-0.025, 0.2, None], None),
        (2, [0.0, 0.05], 0.05),
        (3, [], 0.0),
        (4, None, None),
    ]
    return {"embeddings": EMBEDDING_ROWS}, expected


@pytest.fixture(scope="module")
def outcomes(request, session, tmp_path_factory):
    """Run the selected examples concurrently, since one leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]

    def check_example(name, warehouse_dir):
        tables, expected = EXAMPLES[name]()
        for table, table_schema in SCHEMAS.items():
            write_table(
                warehouse_dir / f"{table}.parquet", table_schema, tables.get(table, [])
            )
        with scratch_scope(session):
            assert_same_rows(
                discover_queries()[name](session, str(warehouse_dir)), expected
            )

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(check_example, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    outcomes[name].result()
