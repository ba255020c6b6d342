"""Generate skewed tables in which one project, key, value or duplicate row makes up a third.

All identifiers are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

from lakegauge.queries.warehouse import LOAD_DAY, SCORING_DAY, VALUATION_DAY
from lakegauge.schemas import INPUT_SCHEMAS
from tests.tables import write_table

NUM_ROWS = 12_000
NUM_FILES = 8


def write_skewed_warehouse(output_dir: Path) -> None:
    row_factories = {
        "catalog_lines": _make_listing_row,
        "table_props": lambda n: (*_make_table_key(n), "numRows", "1"),
        "table_meta": lambda n: (
            *_make_table_key(n),
            "ann",
            "true",
            3,
            1,
            10,
            1,
            1,
            10,
            SCORING_DAY,
        ),
        "table_counts": lambda n: (*_make_table_key(n), 5, 4, 1, SCORING_DAY),
        "table_scores": _make_score_row,
        "person_staging": _make_record,
        "person_master": _make_person_row,
        "checkups_d": _make_checkup_row,
        "corps_m": _make_corp_row,
        "clinics": lambda n: (n, "North"),
    }
    for name, make_row in row_factories.items():
        for part in range(NUM_FILES):
            rows = [make_row(n) for n in range(part, NUM_ROWS, NUM_FILES)]
            write_table(
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                INPUT_SCHEMAS[name],
                rows,
            )


def _skew_key(n: int, remainder: int) -> int:
    """Return a single hot key when ``n % 3 == remainder``, and ``n`` otherwise."""
    return remainder + 3 if n % 3 == remainder else n


def _make_table_key(n: int) -> tuple[str, str]:
    """Build a table key so a third of the rows share a project and another third are duplicates."""
    n = _skew_key(n, 1)
    return f"project{_skew_key(n, 0)}", f"table{n}"


def _make_listing_row(n: int) -> tuple:
    project, table = _make_table_key(n)
    n = _skew_key(n, 1)
    return project, LOAD_DAY, 10_000 * n, "owner:ann" if n % 5 else f"tableName:{table}"


def _make_score_row(n: int) -> tuple:
    score = _skew_key(_skew_key(n, 1), 0) / NUM_ROWS
    return *_make_table_key(n), score, 1 - score, 1.0, 1.0, VALUATION_DAY


def _make_record(n: int) -> dict:
    return {
        "record_id": n,
        "jmsfzh": None if n % 3 == 2 else f"{_skew_key(n, 0):018d}",
        "sjhm": f"1{_skew_key(n, 1)}",
        "cysjhm": f"2{n}",
        "xm": f"name{n}",
        "jkkh": f"card{_skew_key(n, 2)}",
        "source_system": f"feed{_skew_key(n, 0) % 8}",
        "updated_at": datetime(2024, 2, 1) + timedelta(minutes=_skew_key(n, 0)),
        "statis_date": LOAD_DAY - timedelta(n % 2),
    }


def _make_person_row(n: int) -> dict:
    return {
        "jmsfzh": f"{_skew_key(n, 1):018d}",
        "xm": f"name{n}",
        "jkkh": f"card{_skew_key(n, 0)}",
        "oneid": str(_skew_key(n, 2)),
        "statis_date": date(2024, 2, 24),
    }


def _make_checkup_row(n: int) -> dict:
    n = _skew_key(n, 1)
    skewed_key = _skew_key(n, 0)
    return {
        "check_id": n,
        "clinic_id": skewed_key,
        "jkkh": f"card{skewed_key}",
        **dict.fromkeys(("age", "systolic"), skewed_key % 150),
        **dict.fromkeys(("height_cm", "weight_kg", "glucose"), skewed_key / 1000),
        "risk_class": "low" if n % 5 else "high",
        "statis_date": LOAD_DAY,
    }


def _make_corp_row(n: int) -> dict:
    n = _skew_key(n, 1)
    skewed_key = _skew_key(n, 0)
    return {
        "corp_id": skewed_key,
        "corp_name": f"corp{n}",
        "rep_jmsfzh": f"{skewed_key:018d}",
    }
