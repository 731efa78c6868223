"""Tests for per-hop counts of the vertices reachable from each origin, computed within cells."""

import pytest

from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, create_df
from tests.support.graphs import create_edges_df, make_street_grid
from waymark.network import neighbourhoods
from waymark.routing import balls

pytestmark = pytest.mark.usefixtures("tiny_jobs")

EDGES, _ = make_street_grid(seed=3)
ORIGINS = [*bf.get_vertices(EDGES), 5000]


def assert_reach_by_hops(spark, **options):
    origins = create_df(spark, zip(ORIGINS * 2), "id long")
    adjacency = bf.build_adjacency(EDGES)
    actual = neighbourhoods.reach_by_hops(
        create_edges_df(spark, EDGES), origins, 3, **options
    )
    hops = {
        origin: [len(path) - 1 for path in bf.best_paths(adjacency, origin, 3).values()]
        for origin in ORIGINS
    }
    assert_rows_equal(
        actual,
        [
            (v, n, hops[v].count(n), sum(m <= n for m in hops[v]))
            for v in ORIGINS
            for n in set(hops[v])
        ],
    )


def test_single_cell_network_does_not_shuffle_labels(spark, monkeypatch):
    monkeypatch.setattr(
        balls, "grow", lambda *_: pytest.fail("every origin's ball was shuffled")
    )
    assert_reach_by_hops(spark)


def test_hop_counts_are_correct_for_split_and_oversized_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "_RIM_ALLOWANCE", 5)
    assert_reach_by_hops(spark, capacity=12)
