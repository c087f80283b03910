"""Compare every query that has reference SQL against the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.queries.catalog import all_queries, get_query_sql
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare(name: str, tables: str) -> None:
        query = QUERIES[name]
        assert_matches_sql(
            query(spark, data_dirs[tables]), get_query_sql(query), data_dirs[tables]
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
