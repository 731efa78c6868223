"""Tests that bridge detection aggregates subtrees locally within each cell."""

from itertools import pairwise

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.graphs import create_links_df
from waymark.network import weak_spots

pytestmark = pytest.mark.usefixtures("tiny_jobs")


def test_only_local_subtree_roots_are_aggregated_with_joins(spark, monkeypatch):
    joined_row_counts = []
    original_subtree_totals = weak_spots._subtree_totals

    def spy_subtree_totals(partial_totals_df):
        joined_row_counts.append(partial_totals_df.count())
        return original_subtree_totals(partial_totals_df)

    monkeypatch.setattr(weak_spots, "_subtree_totals", spy_subtree_totals)
    result_df = weak_spots.find_bridges(
        create_links_df(spark, [*pairwise(range(100)), (45, 55)]), capacity=100
    )
    assert_rows_equal(
        result_df, [(n, n + 1, n + 1, 99 - n) for n in range(99) if not 45 <= n < 55]
    )
    assert sum(joined_row_counts) <= 5
