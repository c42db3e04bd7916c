"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlens.queries.index import all_queries, get_query_sql
from tests import awkward_shop
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_query_sql(query)
}


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    awkward_shop.write_tables(spark, data_dir)
    return data_dir


@pytest.fixture(scope="module", params=["awkward_dir", "small_dir"])
def comparisons(spark, request):
    """Yield futures for the selected comparisons, keyed by query name.

    They run concurrently because a single query cannot use all cores on tables this small.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare_with_sql(query) -> None:
        assert_matches_sql(query(spark, data_dir), get_query_sql(query), data_dir)

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare_with_sql, query)
            for name, query in reversed(QUERIES_WITH_SQL.items())
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
