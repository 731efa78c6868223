"""Check that every query handles empty input tables."""

import pytest

from tests.support.compare import assert_rows_equal
from waymark.operators.quality import RULES
from waymark.queries.catalog import all_queries

EXPECTED_ON_EMPTY_INPUT = {
    "approx_daily_demand": [("all", 0, 0, 0)],
    "line_match_counts": [("a", 0), ("b", 0)],
    "map_validation": [(rule, 0, None) for rule in RULES],
    "sample_hit_ratio": [(0, 0, None)],
    "sample_id_range": [(sample_id, 0) for sample_id in range(100_000)],
}


@pytest.fixture(scope="module")
def data_dir(empty_dir):
    return empty_dir


@pytest.mark.parametrize(
    "name",
    [pytest.param(name, marks=pytest.mark.query(name)) for name in all_queries()],
)
def test_query_handles_empty_tables(result, name):
    assert_rows_equal(result, EXPECTED_ON_EMPTY_INPUT.get(name, []))
