"""Tests for cell-based algorithms, using a small cell capacity to partition the graph as on a large map."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, create_df, collect_rows
from tests.support.graphs import (
    create_edges_df,
    create_graph,
    create_links_df,
    create_positions_df,
    sample_vertex_pairs,
    make_street_grid,
)
from waymark.network import flood, neighbourhoods
from waymark.network.cells import partition_edges
from waymark.network.components import connected_components
from waymark.network.paths import find_paths_between
from waymark.network.regions import assign_balanced_regions
from waymark.network.strong import strongly_connected_components
from waymark.network.weak_spots import find_branches, find_bridges
from waymark.operators.graph import Graph
from waymark.plans import workspace
from waymark.routing import shortcuts
from waymark.routing.long_range import find_least_cost_routes
from waymark.routing.shortcuts import ShortcutIndex
from waymark.sources.files import SharedPath

pytestmark = pytest.mark.usefixtures("tiny_jobs")

CAPACITY = 45
EDGES, POSITIONS = make_street_grid(seed=3)
# Integer-valued costs tie often and sum without rounding error. About a third of the edges have zero cost.
COSTS = {edge: float(random.Random(sum(edge)).choice([0, 1, 3])) for edge in EDGES}


def create_costs_df(spark, costs):
    return create_df(
        spark,
        [(*edge, cost) for edge, cost in costs.items()],
        "src long, dst long, cost double",
    )


@pytest.fixture(scope="module")
def positions(spark):
    return create_positions_df(spark, POSITIONS)


@pytest.fixture(scope="module")
def cells(spark, positions):
    return partition_edges(create_costs_df(spark, COSTS), positions, CAPACITY)


def test_cells_respect_capacity_and_contain_each_edge_once(cells):
    edges = collect_rows(cells.edges.select("src", "dst", "cell"))
    vertex_cells = {
        (vertex, cell) for *endpoints, cell in edges for vertex in endpoints
    }
    cell_counts = Counter(vertex for vertex, _ in vertex_cells)

    assert cells.any_cut and sorted(edge[:2] for edge in edges) == sorted(EDGES)
    assert max(Counter(cell for *_, cell in edges).values()) <= CAPACITY
    assert_rows_equal(
        cells.vertices.select("id", "cell", "portal"),
        [(v, cell, cell_counts[v] > 1) for v, cell in vertex_cells],
    )


def test_fewest_hop_routes_break_ties_lexicographically_across_cells_and_shards(
    spark, positions, monkeypatch
):
    monkeypatch.setattr(flood, "SEARCHES_PER_TASK", 40)
    monkeypatch.setattr("waymark.network.paths.HORIZON_EDGES", 4)
    monkeypatch.setattr(flood, "PASSES_PER_FOLD", 3)
    pairs = sample_vertex_pairs(EDGES, 400)
    adjacency = bf.build_adjacency(EDGES)
    graph = Graph(
        create_graph(spark, EDGES).vertices,
        create_costs_df(spark, dict.fromkeys(EDGES, 1.0)),
    )
    result_df = find_least_cost_routes(
        graph, create_edges_df(spark, pairs), positions, CAPACITY
    )

    expected_paths = {
        (src, dst): bf.best_paths(adjacency, src).get(dst) for src, dst in pairs
    }
    assert_rows_equal(
        result_df.select("src", "dst", "path"),
        [(*pair, path and list(path)) for pair, path in expected_paths.items()],
    )


def test_least_cost_paths_have_no_cycles_with_zero_cost_edges(spark, cells):
    pairs = sample_vertex_pairs(EDGES, 300)
    result_rows = collect_rows(
        find_paths_between(cells, create_df(spark, pairs, "root long, goal long"))
    )

    labels = {
        (root, goal): bf.dijkstra(COSTS, {root: 0}).get(goal) for root, goal in pairs
    }
    assert_rows_equal(
        [row[:3] for row in result_rows],
        [(*pair, label[0]) for pair, label in labels.items() if label],
    )
    for root, goal, cost, path in result_rows:
        assert (path[-1], path[0]) == (root, goal) and len(set(path)) == len(path)
        assert sum(COSTS[edge] for edge in pairwise(path[::-1])) == cost


@pytest.mark.parametrize("capacity", [2 * CAPACITY, 1000], ids=["cut", "whole"])
def test_shortest_paths_through_hubs_break_ties_lexicographically(
    spark, positions, capacity
):
    vertices = sorted(POSITIONS)
    edges = EDGES | bf.undirected(
        [*((1000, v) for v in vertices[::4]), *((-1000, v) for v in vertices[1::5])]
    )
    pairs = {*sample_vertex_pairs(edges, 300), (1000, -1000), (903, 1000)}
    reverse_adjacency = bf.build_adjacency((b, a) for a, b in edges)
    cells = partition_edges(
        create_costs_df(spark, dict.fromkeys(edges, 1.0)), positions, capacity
    )
    result_df = find_paths_between(
        cells, create_df(spark, pairs, "root long, goal long"), hub_degree=9
    )

    expected_paths = {
        (root, goal): bf.best_paths(reverse_adjacency, goal).get(root)
        for root, goal in pairs
    }
    assert_rows_equal(
        result_df,
        [
            (*pair, len(path) - 1.0, list(path))
            for pair, path in expected_paths.items()
            if path
        ],
    )


def test_skips_search_for_goal_without_incoming_edges(spark, positions, monkeypatch):
    cycle = {*pairwise(range(12)), (11, 0)}
    cells = partition_edges(
        create_costs_df(spark, dict.fromkeys({*cycle, (50, 3)}, 1.0)),
        positions,
        capacity=8,
    )
    searched_pairs = []
    original_paths_to_goals = flood.paths_to_goals

    def spy_paths_to_goals(cells, goals, **kwargs):
        searched_pairs.extend(collect_rows(goals.select("root", "id")))
        return original_paths_to_goals(cells, goals, **kwargs)

    monkeypatch.setattr(flood, "paths_to_goals", spy_paths_to_goals)
    result_df = find_paths_between(
        cells, create_df(spark, [(0, 50), (50, 4)], "root long, goal long")
    )
    assert collect_rows(result_df) == [(50, 4, 2.0, [4, 3, 50])] and searched_pairs == [
        (50, 4)
    ]


def test_nearest_sources_break_ties_by_source(spark, cells):
    sources = {
        vertex: 50 - index for index, vertex in enumerate(sorted(POSITIONS)[::8])
    }
    result_df = flood.find_nearest_sources(
        cells, create_df(spark, sources.items(), "id long, source long")
    )
    assert_rows_equal(
        result_df,
        [
            (v, source, cost)
            for v, (cost, source) in bf.dijkstra(COSTS, sources).items()
        ],
    )


def test_cost_limit_is_inclusive(spark, cells):
    roots = [*sorted(POSITIONS)[::5], 5000]
    targets = [*sorted(POSITIONS)[::2], 5000]
    result_df = flood.compute_costs_within_limit(
        cells,
        create_df(spark, zip(roots), "root long"),
        4.0,
        create_df(spark, zip(targets), "id long"),
    )

    reachable_costs = [
        (root, v, cost)
        for root in roots
        for v, (cost, _) in bf.dijkstra(COSTS, {root: 0}).items()
    ]
    assert_rows_equal(
        result_df, [row for row in reachable_costs if row[1] in targets and row[2] <= 4]
    )


def test_connected_components_across_multiple_block_levels(spark):
    links = {*pairwise(random.Random(0).sample(range(1000, 2000), 150)), *EDGES}
    expected = [
        (vertex, min(members), len(members))
        for vertex, members in bf.groups(links).items()
    ]
    assert_rows_equal(
        connected_components(create_edges_df(spark, links), block_links=16), expected
    )


def test_strongly_connected_components_with_cycles_spanning_cells(spark, positions):
    cycle = [*range(2000, 2060), 2000]
    chain = [2010, *range(3000, 3060), min(POSITIONS)]
    edges = {*EDGES, *pairwise(cycle), *pairwise(chain)}
    assert_rows_equal(
        strongly_connected_components(
            create_edges_df(spark, edges), positions, CAPACITY
        ),
        bf.strong_component_rows(edges),
    )


def test_finds_branches_spanning_multiple_cells(spark, positions):
    edges = {*EDGES, *pairwise([903, *range(2000, 2050)]), (2020, 2100)}
    assert_rows_equal(
        find_branches(create_links_df(spark, edges), positions, CAPACITY),
        bf.branch_rows(edges),
    )


def test_finds_bridges_between_cycles_in_different_cells(spark, positions):
    edges = {*EDGES, *pairwise([903, *range(2000, 2012), 2006])}
    assert_rows_equal(
        find_bridges(create_links_df(spark, edges), positions, 2 * CAPACITY),
        bf.bridge_rows(edges),
    )


def test_regions_are_balanced_and_deterministic_without_positions(spark):
    links_df = create_links_df(spark, EDGES)
    assignments = collect_rows(
        assign_balanced_regions(links_df, regions=4, capacity=CAPACITY)
    )

    assert max(Counter(region for _, region in assignments).values()) == math.ceil(
        len(assignments) / 4
    )
    assert_rows_equal(
        assign_balanced_regions(links_df.repartition(5), regions=4, capacity=CAPACITY),
        assignments,
    )


@pytest.mark.parametrize(
    "capacity", [CAPACITY, 9], ids=["rims fit", "some rims too large"]
)
def test_betweenness_and_reach_counts_match_brute_force(spark, positions, capacity):
    edges_df = create_edges_df(spark, EDGES)
    adjacency = bf.build_adjacency(EDGES)
    expected_reach = [
        (vertex, len(bf.best_paths(adjacency, vertex, 4)))
        for vertex in bf.get_vertices(EDGES)
    ]

    assert_rows_equal(
        neighbourhoods.betweenness(edges_df, positions, 4, capacity),
        bf.betweenness(EDGES, 4).items(),
    )
    assert_rows_equal(
        neighbourhoods.compute_reach_counts(edges_df, positions, 4, capacity),
        expected_reach,
    )


@pytest.mark.parametrize("capacity", [CAPACITY, 1000], ids=["cut", "whole"])
def test_pairs_with_common_endpoint_share_a_search(
    spark, positions, monkeypatch, capacity
):
    monkeypatch.setattr("waymark.network.paths.GOALS_PER_SEARCH", 40)
    first, *others, last = sorted(POSITIONS)
    pairs = [(first, v) for v in others] + [(v, last) for v in others]
    edges = bf.undirected(EDGES)
    searches = set()
    original_paths_to_goals = flood.paths_to_goals

    def spy_paths_to_goals(cells, goals, **kwargs):
        searches.update(collect_rows(goals.select("root", "lane")))
        return original_paths_to_goals(cells, goals, **kwargs)

    monkeypatch.setattr(flood, "paths_to_goals", spy_paths_to_goals)
    cells = partition_edges(
        create_costs_df(spark, dict.fromkeys(edges, 1.0)), positions, capacity
    )
    result_df = find_paths_between(
        cells, create_df(spark, pairs, "root long, goal long")
    )
    expected_paths = {
        (root, goal): bf.best_paths(bf.build_adjacency(edges), goal).get(root)
        for root, goal in pairs
    }
    assert_rows_equal(
        result_df,
        [
            (*pair, len(path) - 1.0, list(path))
            for pair, path in expected_paths.items()
            if path
        ],
    )
    assert searches == {
        (endpoint, lane) for endpoint in (first, last) for lane in (0, 1)
    }


@pytest.mark.parametrize("max_degree", [5, 16], ids=["with a core", "without"])
def test_shortcuts_preserve_hop_counts_and_reduce_steps(
    spark, tmp_path, monkeypatch, max_degree
):
    monkeypatch.setattr("waymark.routing.shortcuts.MAX_REMOVED_DEGREE", max_degree)
    graph = create_graph(spark, EDGES)
    pairs = [*sample_vertex_pairs(EDGES, 40), (903, 903)]
    adjacency = bf.build_adjacency(EDGES)
    ShortcutIndex.build(graph.edges, str(tmp_path))
    routes = (
        ShortcutIndex.load(spark, str(tmp_path))
        .routes(graph.vertices, create_edges_df(spark, pairs))
        .collect()
    )

    expected_paths = {
        (src, dst): bf.best_paths(adjacency, src).get(dst) for src, dst in pairs
    }
    expected = [
        (*pair, path and len(path) - 1) for pair, path in expected_paths.items()
    ]
    assert_rows_equal(
        [(route.src, route.dst, route.hops) for route in routes], expected
    )
    found_routes = [route for route in routes if route.status == "found"]
    for route in found_routes:
        assert (route.path[0], route.path[-1], len(route.path) - 1) == (
            route.src,
            route.dst,
            route.hops,
        )
        assert set(pairwise(route.path)) <= EDGES
    assert sum(route.steps for route in found_routes) < (
        0.7 if max_degree == 16 else 1
    ) * sum(route.hops for route in found_routes)


def test_long_chain_uses_logarithmic_steps_and_constant_scratch_space(
    spark, tmp_path, monkeypatch
):
    graph = create_graph(spark, bf.undirected(pairwise(range(10_000))))
    table_counts = []
    original_bridge = shortcuts._bridge

    def spy_bridge(marked_df):
        table_counts.append(
            len(
                SharedPath(
                    spark, workspace.new_scratch_path(spark, "any").rpartition("/")[0]
                ).names()
            )
        )
        return original_bridge(marked_df)

    monkeypatch.setattr(shortcuts, "_bridge", spy_bridge)
    with workspace.scratch_scope(spark):
        index = ShortcutIndex.build(graph.edges, str(tmp_path))
    assert len(table_counts) > 10 and set(table_counts) == {2}
    for route in index.routes(
        graph.vertices, create_edges_df(spark, [(0, 9999), (1234, 7777)])
    ).collect():
        assert route.path == list(
            range(route.src, route.dst + 1)
        ) and route.steps <= 2 * math.log2(10_000)
