"""Tests for searches on skewed graphs, where a few high-degree vertices (hubs) account for many of the edges."""

import random

import pytest

from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, create_df, collect_rows
from tests.support.graphs import (
    create_edges_df,
    create_graph,
    sample_vertex_pairs,
    make_street_grid,
)
from waymark.network import neighbourhoods
from waymark.operators.graph import find_hubs
from waymark.routing import alternatives, balls
from waymark.routing.alternatives import find_k_shortest_routes

pytestmark = pytest.mark.usefixtures("tiny_jobs")

STREETS, POSITIONS = make_street_grid(seed=5, side=8)
HUB_DEGREE = 10


def make_edges_with_hubs() -> set:
    """Return the grid edges plus one-way and two-way edges for three hubs in one corner, two of them adjacent."""
    rng = random.Random(1)
    corner_vertices = list(POSITIONS)[:20]
    edges = {*STREETS, (1000, 1001), (1002, 1002)}
    for hub in (1000, 1001, 1002):
        for vertex in rng.sample(corner_vertices, 12):
            edges |= rng.choice(
                [{(hub, vertex)}, {(vertex, hub)}, {(hub, vertex), (vertex, hub)}]
            )
    return edges


EDGES = make_edges_with_hubs()
ADJACENCY = bf.build_adjacency(EDGES)


def test_find_hubs_uses_exact_degree(spark):
    endpoints_df = create_df(spark, [(1,)] * 127 + [(2,)] * 128, "id long").repartition(
        5
    )
    assert (
        collect_rows(find_hubs(endpoints_df)) == [(2,)]
        and find_hubs(endpoints_df, 129) is None
    )


def test_reach_by_hops_with_hubs(spark):
    origins = [*bf.get_vertices(EDGES), 5000]
    result_df = neighbourhoods.reach_by_hops(
        create_edges_df(spark, EDGES),
        create_df(spark, zip(origins), "id long"),
        5,
        HUB_DEGREE,
    )
    hops = {
        origin: [len(path) - 1 for path in bf.best_paths(ADJACENCY, origin, 5).values()]
        for origin in origins
    }
    assert_rows_equal(
        result_df,
        [
            (v, n, hops[v].count(n), sum(m <= n for m in hops[v]))
            for v in origins
            for n in set(hops[v])
        ],
    )


def test_reach_counts_are_exact_with_and_without_hubs_in_range(spark):
    result_df = neighbourhoods.compute_reach_counts(
        create_edges_df(spark, EDGES).repartition(7), radius=4, hub_degree=HUB_DEGREE
    )
    assert_rows_equal(
        result_df,
        [
            (vertex, len(bf.best_paths(ADJACENCY, vertex, 4)))
            for vertex in bf.get_vertices(EDGES)
        ],
    )


def test_betweenness_with_hubs(spark):
    result_df = neighbourhoods.betweenness(
        create_edges_df(spark, EDGES), radius=4, hub_degree=HUB_DEGREE
    )
    assert_rows_equal(result_df, bf.betweenness(EDGES, 4).items())


def test_k_shortest_routes_with_hubs(spark, monkeypatch):
    monkeypatch.setattr(alternatives, "_EARLY_LIMITS", ())
    edges = EDGES | bf.undirected(
        (hub, neighbour) for hub in (1001, 1003) for neighbour in range(2000, 2040)
    )
    pairs = {
        *sample_vertex_pairs(edges, 300),
        (1000, 1003),
        (1003, 2000),
        (2039, 2001),
        (2000, 1000),
        (1002, 1002),
    }
    result_df = find_k_shortest_routes(
        create_graph(spark, edges), create_edges_df(spark, pairs), 3, 5, HUB_DEGREE
    )
    adjacency = bf.build_adjacency(edges)
    ranked_paths = {
        pair: sorted(
            bf.find_simple_paths(adjacency, *pair, 5),
            key=lambda path: (len(path), path),
        )
        for pair in pairs
    }
    expected = [
        (*pair, rank, len(path) - 1, list(path))
        for pair in pairs
        for rank, path in enumerate(ranked_paths[pair][:3], 1)
    ]
    assert_rows_equal(result_df, expected)


SEARCHES = {
    "rings": lambda graph: neighbourhoods.reach_by_hops(graph.edges, graph.vertices, 2),
    "betweenness": lambda graph: neighbourhoods.betweenness(graph.edges, radius=2),
    "alternatives": lambda graph: find_k_shortest_routes(
        graph, graph.vertices.selectExpr("id src", "-id dst"), 3, 4
    ),
}


@pytest.mark.parametrize("name", SEARCHES)
def test_label_count_is_linear_in_hub_degree(spark, monkeypatch, name):
    label_counts = []
    original_grow = balls.grow
    degree = 2000

    def spy_grow(*args, **kwargs):
        labels_df = original_grow(*args, **kwargs)
        label_counts.append(labels_df.count())
        return labels_df

    monkeypatch.setattr(balls, "grow", spy_grow)
    star_edges = bf.undirected(
        (0, leaf) for leaf in range(-degree // 2, degree // 2 + 1)
    )
    assert SEARCHES[name](create_graph(spark, star_edges)).count() >= degree
    assert sum(label_counts) <= 10 * degree
