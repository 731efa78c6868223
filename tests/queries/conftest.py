"""For tests marked ``query(name)``, ``result`` provides that query's output on ``data_dir`` as an Arrow table."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.brute_force import InMemoryDataset
from waymark.queries.catalog import all_queries


@pytest.fixture
def plain(data_dir):
    return InMemoryDataset(data_dir)


@pytest.fixture(scope="module")
def started(request, spark, data_dir):
    """Submit the queries for this module's selected tests to a thread pool and yield their futures by name.

    Queries run concurrently because single-threaded planning dominates runtime on tiny tables.
    """

    def run_query(name):
        return all_queries()[name](spark, data_dir).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(
        mark.args[0] for test in tests for mark in test.iter_markers("query")
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started):
    return started[request.node.get_closest_marker("query").args[0]].result()
