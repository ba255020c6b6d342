"""Test that every built-in query with reference SQL returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakegauge.queries import discover_queries, get_reference_sql
from lakegauge.sources.scratch import scratch_scope
from tests.compare import assert_matches_sql
from tests.tables import LARGE_SCALE_CONFIG, settings

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}
WAREHOUSE_CONFIGS = {"sample": {}, "odd": LARGE_SCALE_CONFIG, "empty": {}}


@pytest.fixture(scope="module", params=WAREHOUSE_CONFIGS)
def comparisons(request, session):
    """Run a warehouse's selected comparisons concurrently, since one leaves most cores idle."""
    warehouse_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def check_query(query):
        with scratch_scope(session):
            assert_matches_sql(
                query(session, warehouse_dir), get_reference_sql(query), warehouse_dir
            )

    with settings(session, WAREHOUSE_CONFIGS[request.param]), ThreadPoolExecutor(
        5
    ) as pool:
        yield {
            name: pool.submit(check_query, QUERIES_WITH_SQL[name])
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
