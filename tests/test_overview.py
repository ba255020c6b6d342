"""Test the per-person overview. All people and identifiers are synthetic."""

from decimal import Decimal

import pytest

from lakegauge.operators.overview import person_overview
from lakegauge.schemas import (
    CHECKUPS_SCHEMA,
    CORPS_SCHEMA,
    PERSON_MASTER_SCHEMA,
    PERSON_STAGING_SCHEMA,
)
from tests.compare import assert_same_rows
from tests.event_log import measured
from tests.tables import LARGE_SCALE_CONFIG, create_df, person, record, settings


def build_overview(spark, master, staged, checkups):
    tables = (
        (PERSON_MASTER_SCHEMA, master),
        (PERSON_STAGING_SCHEMA, staged),
        (CHECKUPS_SCHEMA, checkups),
        (CORPS_SCHEMA, []),
    )
    return person_overview(*(create_df(spark, schema, rows) for schema, rows in tables))


@pytest.mark.usefixtures("large_plans")
def test_records_and_checkups_are_shuffled_once(spark, event_log_dir):
    person_ids = range(1, 101)
    record_ids = range(10, 1010)
    master = [person(f"K{n}", str(n), jkkh=f"C{n}") for n in person_ids]
    staged = [record(n, f"K{n // 10}") for n in record_ids]
    checkups = [{"check_id": n, "jkkh": f"C{n // 10}"} for n in record_ids]
    with measured(spark, event_log_dir) as metrics:
        rows = build_overview(spark, master, staged, checkups).collect()
    assert [(row.record_cnt, row.checkup_cnt) for row in rows] == [(10, 10)] * len(
        person_ids
    )
    assert metrics.shuffled < len(staged) + len(checkups) + 7 * len(person_ids)


@pytest.mark.parametrize("plans", [{}, LARGE_SCALE_CONFIG], ids=["small", "large"])
@pytest.mark.parametrize("n_strangers", [0, 1000], ids=["hot", "ordinary"])
def test_deduplicates_rows_but_counts_null_and_reused_ids(spark, plans, n_strangers):
    master = [
        person("11", "1", jkkh="C1"),
        person("22", "2"),
        person("22", "3"),
        person("3", None),
    ]
    staged = [
        record(1, "11"),
        record(1, "11", source_system="app"),
        record(None, "11", source_system=None),
        *(record(2, key) for key in (None, "", "22", "3")),
        *(record(n, f"K{n}") for n in range(n_strangers)),
    ]
    checkups = [
        {"check_id": 1, "jkkh": "C1", "fee": Decimal("1.50"), "risk_class": "low"},
        {"check_id": 1, "jkkh": "C1", "fee": Decimal("2.00")},
        {"jkkh": "C1"},
        {"check_id": 2, "fee": Decimal("9.00")},
        *({"check_id": n, "jkkh": f"X{n}"} for n in range(n_strangers)),
    ]
    empty_aggregates = 0, [], 0, Decimal("0.00"), None, None, 0
    with settings(spark, plans):
        assert_same_rows(
            build_overview(spark, master * 2, staged * 2, checkups * 2),
            [
                ("1", 3, ["app", "desk"], 3, Decimal("3.50"), None, "low", 0),
                *((oneid, *empty_aggregates) for oneid in ("2", "3", None)),
            ],
        )
