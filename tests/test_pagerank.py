"""Tests for PageRank within cells, across cell boundaries, and with the join-based fallback."""

from collections import Counter
from itertools import pairwise

import pytest

from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal
from tests.support.graphs import create_edges_df, create_positions_df, make_street_grid
from waymark.network import pagerank

pytestmark = pytest.mark.usefixtures("tiny_jobs")

STREETS, POSITIONS = make_street_grid(seed=2, side=9)
EDGES = STREETS | set(pairwise(range(1000, 1150)))


def reference_pagerank(edges, iterations):
    vertices = bf.get_vertices(edges)
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(iterations):
        dangling_mass, incoming = (
            sum(scores[vertex] for vertex in vertices if not out_degree[vertex]),
            Counter(),
        )
        for src, dst in edges:
            incoming[dst] += scores[src] / out_degree[src]
        scores = {
            v: 0.15 / len(vertices)
            + 0.85 * (incoming[v] + dangling_mass / len(vertices))
            for v in vertices
        }
    return scores.items()


def test_partitioned_graph_avoids_shuffle_per_iteration(spark, monkeypatch):
    monkeypatch.setattr(
        pagerank, "_walk", lambda *_: pytest.fail("every step shuffled the graph")
    )
    actual = pagerank.pagerank(
        create_edges_df(spark, EDGES),
        4,
        positions=create_positions_df(spark, POSITIONS),
        capacity=60,
    )
    assert_rows_equal(actual, reference_pagerank(EDGES, 4))


def test_falls_back_to_joins_when_hub_neighbourhood_exceeds_task_capacity(spark):
    star = bf.undirected((0, leaf) for leaf in range(1, 60)) | {(1, 100)}
    assert_rows_equal(
        pagerank.pagerank(create_edges_df(spark, star), 3, capacity=8),
        reference_pagerank(star, 3),
    )
