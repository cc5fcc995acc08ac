"""Check that every query matches its SQL definition on the shared test tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tillhouse.queries import loads, maintenance, streams
from tillhouse.queries.definitions import list_queries, load_query_sql
from tillhouse.queries.index import all_queries

JOB_MODULES = {module.__name__ for module in (loads, maintenance, streams)}


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Yield a query result getter. Jobs start concurrently up front, as they mostly wait on small steps."""
    queries = all_queries()
    with ThreadPoolExecutor(3) as pool:
        futures = {
            name: pool.submit(queries[name], spark, data_dir)
            for name in list_queries()
            if queries[name].__module__ in JOB_MODULES
        }

        def get_result(name: str):
            return (
                futures[name].result()
                if name in futures
                else queries[name](spark, data_dir)
            )

        yield get_result
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_queries())
def test_query_matches_sql_definition(result_of, duck, name):
    assert_matches_sql(result_of(name), duck, load_query_sql(name))
