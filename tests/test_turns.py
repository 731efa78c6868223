"""Tests for turn restrictions at high-degree junctions."""

import random
from math import log2

import pytest

from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, create_df
from tests.support.graphs import create_edges_df, create_graph, sample_vertex_pairs
from waymark.routing.fewest_hops import Router
from waymark.routing.turns import find_restricted_routes, build_state_edges

pytestmark = pytest.mark.usefixtures("tiny_jobs")

WAYS_SCHEMA = "way_id long, refs array<long>"
RELATIONS_SCHEMA = (
    "relation_id long, members array<struct<_type string, _ref long, _role string>>, "
    "tag_keys array<string>, tag_vals array<string>"
)


def build_allowed_turns(adjacency: dict, links: list, restrictions: list) -> dict:
    """Map each ``(vertex, previous vertex)`` state to its allowed successors. Each link is a way whose ID is its index."""

    def is_allowed(prev, via, to):
        applicable = [
            rule
            for rule in restrictions
            if rule[1] == via and set(links[rule[0]]) == {prev, via}
        ]
        return all(
            (set(links[to_way]) == {via, to}) == is_mandatory
            for _, _, to_way, is_mandatory in applicable
        )

    states = [(via, prev) for via in adjacency for prev in (None, *adjacency[via])]
    return {
        (via, prev): [(to, via) for to in adjacency[via] if is_allowed(prev, via, to)]
        for via, prev in states
    }


def reference_route(turns: dict, src: int, dst: int) -> tuple:
    paths = [
        [vertex for vertex, _ in path]
        for path in bf.best_paths(turns, (src, None), 10).values()
    ]
    hops, path = min(
        ((len(path) - 1, path) for path in paths if path[-1] == dst),
        default=(None, None),
    )
    return src, dst, "found" if path else "no_path", hops, path


def test_finds_shortest_allowed_route_with_many_restrictions_at_hubs(spark):
    rng = random.Random(3)
    inner = rng.sample(range(10, 99), 13)
    outer = range(100, 106)
    links = [(hub, vertex) for hub in (1, 200) for vertex in rng.sample(inner, 11)]
    links += [
        (vertex, outer_vertex)
        for outer_vertex in outer
        for vertex in rng.sample(inner, 4)
    ] + [(1, leaf) for leaf in range(2, 7)]
    restrictions = []
    for via in [1] * 70 + [200] * 30 + inner:
        incident_ways = [way_id for way_id, link in enumerate(links) if via in link]
        restrictions.append(
            (
                rng.choice(incident_ways),
                via,
                rng.choice(incident_ways),
                rng.random() < 0.1,
            )
        )
    relations = [
        (
            n,
            [("way", a, "from"), ("node", via, "via"), ("way", b, "to")],
            ["restriction"],
            [("no_x", "only_x")[is_mandatory]],
        )
        for n, (a, via, b, is_mandatory) in enumerate(restrictions)
    ]
    edges = bf.undirected(links)
    graph = create_graph(spark, edges)
    pairs = sample_vertex_pairs(edges, 400)
    ways = create_df(spark, enumerate(map(list, links)), WAYS_SCHEMA)
    actual = find_restricted_routes(
        graph,
        create_edges_df(spark, pairs),
        create_df(spark, relations, RELATIONS_SCHEMA),
        ways,
    )
    turns = build_allowed_turns(bf.build_adjacency(edges), links, restrictions)
    assert_rows_equal(actual, [reference_route(turns, *pair) for pair in pairs])


def test_restricting_every_incoming_way_does_not_enumerate_all_turns(spark):
    degree = 2048
    leaves = range(1, degree + 1)
    ways = create_df(spark, [(leaf, [0, leaf]) for leaf in leaves], WAYS_SCHEMA)
    no_u_turns = ways.selectExpr(
        "way_id AS from_way", "0L AS via", "way_id AS to_way", "false AS only"
    )
    state_edges = build_state_edges(
        create_edges_df(spark, bf.undirected((0, leaf) for leaf in leaves)),
        no_u_turns,
        ways,
    )
    assert state_edges.count() == 2 * degree * (log2(degree) + 1)


def test_only_restricted_targets_are_searched_twice(spark, monkeypatch):
    pair_counts, original_search = [], Router.search

    def search_spy(router, pairs):
        pair_counts.append(pairs.count())
        return original_search(router, pairs)

    monkeypatch.setattr(Router, "search", search_spy)
    restriction = (
        0,
        [("way", 0, "from"), ("node", 2, "via"), ("way", 1, "to")],
        ["restriction"],
        ["no_straight_on"],
    )
    graph = create_graph(spark, {(1, 2), (2, 3)})
    ways = create_df(spark, [(0, [1, 2]), (1, [2, 3])], WAYS_SCHEMA)
    actual = find_restricted_routes(
        graph,
        create_edges_df(spark, [(1, 2), (1, 3), (2, 3)]),
        create_df(spark, [restriction], RELATIONS_SCHEMA),
        ways,
    )
    assert_rows_equal(
        actual,
        [
            (1, 2, "found", 1, [1, 2]),
            (1, 3, "no_path", None, None),
            (2, 3, "found", 1, [2, 3]),
        ],
    )
    assert pair_counts == [4]
