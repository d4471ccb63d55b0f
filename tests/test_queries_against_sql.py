"""Compare every query that can be expressed in plain SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flatworth.queries import get_queries, load_expected_sql
from tests.support import LARGE_TABLE_SETTINGS, assert_matches_sql

QUERIES = get_queries()
EXPECTED_SQL = load_expected_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, hostile_dir):
    """Run the selected comparisons concurrently, since each is mostly idle on small tables."""
    scenarios = {
        "given": (small_dir, {}),
        "hostile_and_as_if_large": (hostile_dir, LARGE_TABLE_SETTINGS),
    }

    def run_comparison(name, tables):
        data_dir, settings = scenarios[tables]
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        assert_matches_sql(
            QUERIES[name](session, data_dir), EXPECTED_SQL[name], data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "hostile_and_as_if_large"])
@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
