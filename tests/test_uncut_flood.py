"""Tests for cost-bounded searches in networks that fit in a single cell."""

from itertools import pairwise

import pytest

from tests.support.compare import assert_rows_equal, create_df
from waymark.network import flood
from waymark.network.cells import partition_edges

pytestmark = pytest.mark.usefixtures("tiny_jobs")


def test_hot_cell_searches_are_sharded_without_shuffling_the_index(spark, monkeypatch):
    cells = partition_edges(
        create_df(
            spark,
            [(*edge, 1.5) for edge in pairwise(range(20))],
            "src long, dst long, cost double",
        )
    )
    monkeypatch.setattr(flood, "SEARCHES_PER_TASK", 4)
    monkeypatch.setattr(
        flood, "_search_cells", lambda *_: pytest.fail("an indexed cell was shuffled")
    )
    actual = flood.compute_costs_within_limit(
        cells, create_df(spark, zip(range(15)), "root long"), 3.0
    )
    assert_rows_equal(
        actual,
        [(root, root + hops, 1.5 * hops) for root in range(15) for hops in range(3)],
    )
