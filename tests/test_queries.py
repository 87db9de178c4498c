"""Test that every query with a SQL equivalent matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matinee.plans.index import QUERIES
from tests.support import assert_same_rows, run_duckdb_query, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since query planning dominates the runtime on small tables."""

    def run_query(name, data_dir):
        df = QUERIES[name](spark, data_dir)
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(request, results, folder, name):
    actual, plan = results[name, folder].result()
    assert_same_rows(
        actual,
        run_duckdb_query(get_reference_sql(name), request.getfixturevalue(folder)),
    )
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
