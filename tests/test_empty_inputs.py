"""Test that queries without reference SQL handle empty input tables."""

import pytest

from lakegauge.queries import discover_queries, get_reference_sql

QUERIES_WITHOUT_SQL = {
    name: query
    for name, query in discover_queries().items()
    if not get_reference_sql(query)
}

# These queries return one row per table (5) or column (55), even when the tables are empty.
EXPECTED_ROW_COUNTS = {
    "file_inventory": 5,
    "table_profile_approx": 5,
    "column_cardinality_approx": 55,
}


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(
        QUERIES_WITHOUT_SQL[name](spark, empty_dir).collect()
    ) == EXPECTED_ROW_COUNTS.get(name, 0)
