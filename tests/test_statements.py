"""Test that each query with a reference SQL statement returns exactly the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stridelake.catalogue import discover_queries
from stridelake.session import session_settings
from stridelake.statements import has_statement
from tests.support import FINE_GRAINED_SETTINGS, assert_same_rows, run_reference_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if has_statement(name)
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Small queries are latency-bound, so they run concurrently."""

    def run_query(name, data_dir, settings):
        session = spark.newSession()
        with session_settings(session, settings):
            return QUERIES[name](session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query,
            case["name"],
            request.getfixturevalue(case["tables"]),
            case["settings"],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "settings"),
    [("sample_dir", {}), ("awkward_dir", FINE_GRAINED_SETTINGS), ("empty_dir", {})],
    ids=["sample", "awkward", "empty"],
)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, results, name, tables, settings):
    expected = run_reference_sql(request.getfixturevalue(tables), name)
    assert expected.num_rows or tables == "empty_dir"
    assert_same_rows(results[name, tables].result(), expected)
