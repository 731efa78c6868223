"""Test routing queries that have no SQL equivalent against reference graph searches."""

import math
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, collect_rows


def hops_and_route(path):
    return (None, None) if path is None else (len(path) - 1, bf.format_route(path))


def assert_least_cost_paths(result, dataset, costs):
    """Assert that statuses and costs match Dijkstra's, accepting any simple path of minimum cost."""
    adjacency = bf.build_adjacency(costs)
    expected = []
    for request_no, (src, dst) in dataset.requests.items():
        status, cost_and_label = bf.answer(
            dataset.nodes, src, dst, bf.dijkstra(costs, {src: 0}, adjacency).get(dst)
        )
        expected.append((request_no, status, cost_and_label and cost_and_label[0]))
    actual = collect_rows(result)
    assert_rows_equal([row[:3] for row in actual], expected)
    for request_no, status, cost, route in actual:
        assert (route is not None) == (status == "found")
        if route is not None:
            path = [int(vertex) for vertex in route.split(" -> ")]
            assert (path[0], path[-1]) == dataset.requests[request_no] and len(
                set(path)
            ) == len(path)
            assert sum(costs[edge] for edge in pairwise(path)) == pytest.approx(
                cost, rel=1e-9
            )


@pytest.mark.query("routes_unlimited")
def test_routes_unlimited(result, plain):
    routes = plain.answers(plain.nodes, plain.edges, math.inf)
    expected = [
        (request_no, status, *hops_and_route(path))
        for request_no, (status, path) in routes.items()
    ]
    assert_rows_equal(result, expected)


@pytest.mark.query("shortest_distance_routes")
def test_shortest_distance_routes(result, plain):
    assert_least_cost_paths(result, plain, plain.lengths)


@pytest.mark.query("fastest_car_routes")
def test_fastest_car_routes(result, plain):
    speeds = {row["highway"]: row["car_kmh"] or 0 for row in plain.table("road_speeds")}
    seconds = {}
    for way in sorted(
        plain.way_rows, key=lambda way: speeds.get(way.tag("highway"), 0)
    ):
        if (speed := speeds.get(way.tag("highway"), 0)) > 0:
            seconds |= {
                edge: 3.6 * plain.lengths[edge] / speed
                for edge in way.steps()
                if edge in plain.lengths
            }
    assert_least_cost_paths(result, plain, seconds)


@pytest.mark.query("closure_reroutes")
def test_closure_reroutes(result, plain):
    open_ways = [
        way
        for way in plain.way_rows
        if way.tag("highway") != "construction" and way.tag("access") != "no"
    ]
    old, new = (
        plain.answers(plain.nodes, edges)
        for edges in (plain.edges, bf.build_edges(open_ways, plain.nodes))
    )
    expected = [
        (n, *hops_and_route(old[n][1]), *hops_and_route(new[n][1]))
        for n in old
        if old[n] != new[n]
    ]
    assert_rows_equal(result, expected)


@pytest.mark.query("routes_after_changes")
def test_routes_after_changes(result, plain):
    merged = plain.merged(plain.nodes, "node_changes"), plain.merged(
        plain.ways, "way_changes"
    )
    snapshots = [(plain.nodes, plain.ways), merged]
    old, new = (
        plain.answers(nodes, bf.build_edges(ways.values(), nodes))
        for nodes, ways in snapshots
    )
    expected = [
        (
            n,
            old[n][0],
            new[n][0],
            bf.format_route(old[n][1]),
            bf.format_route(new[n][1]),
        )
        for n in old
        if old[n] != new[n]
    ]
    assert_rows_equal(result, expected)


@pytest.mark.query("turn_restricted_routes")
def test_turn_restricted_routes(result, plain):
    way_edges = defaultdict(set)
    way_nodes = defaultdict(set)
    rules = defaultdict(list)
    for way in plain.way_rows:
        way_edges[way.id] |= {*way.segments, *((b, a) for a, b in way.segments)}
        way_nodes[way.id] |= set(way.refs) - {None}
    for relation, members in plain.relations:
        refs_by_role, rule = {
            (kind, role): ref for kind, role, ref in members
        }, relation.tag("restriction") or ""
        from_way, via, to_way = (
            refs_by_role.get(role)
            for role in (("way", "from"), ("node", "via"), ("way", "to"))
        )
        if (
            len(members) == 3
            and rule.startswith(("no_", "only_"))
            and via in way_nodes[to_way]
        ):
            rules[via].append(
                (way_edges[from_way], way_edges[to_way], rule.startswith("only_"))
            )

    def is_allowed(prev, succ_of, succ):
        return all(
            ((succ_of, succ) in target) == only
            for source, target, only in rules[succ_of]
            if (prev, succ_of) in source
        )

    states = [
        *((via, prev) for prev, via in plain.edges),
        *((src, None) for src, _ in plain.requests.values()),
    ]
    turns = {
        (via, prev): [(v, via) for v in plain.after[via] if is_allowed(prev, via, v)]
        for via, prev in states
    }
    expected = []
    for request_no, (src, dst) in plain.requests.items():
        paths = [
            [vertex for vertex, _ in path]
            for path in bf.best_paths(turns, (src, None), 10).values()
        ]
        shortest = min(
            (path for path in paths if path[-1] == dst),
            key=lambda path: (len(path), path),
            default=None,
        )
        status, path = bf.answer(plain.nodes, src, dst, shortest)
        expected.append((request_no, status, *hops_and_route(path)))
    assert_rows_equal(result, expected)


@pytest.mark.query("routing_shortcut_index")
def test_shortcuts_expand_to_valid_paths(result, plain):
    shortcuts = collect_rows(result)

    assert (
        0
        < len(shortcuts)
        == len({(src, dst) for src, dst, *_ in shortcuts})
        < 2 * len(plain.edges)
    )
    for src, dst, hops, _, route in shortcuts:
        path = [int(vertex) for vertex in route.split(" -> ")]
        assert (path[0], path[-1], len(path) - 1) == (src, dst, hops) and set(
            pairwise(path)
        ) <= plain.edges


@pytest.mark.query("indexed_routes")
def test_indexed_routes_have_minimum_hop_count(result, plain):
    actual = collect_rows(result)
    routes = plain.answers(plain.nodes, plain.edges, math.inf)

    assert_rows_equal(
        [row[:3] for row in actual],
        [(n, status, hops_and_route(p)[0]) for n, (status, p) in routes.items()],
    )
    for request_no, _, hops, steps, route in (
        row for row in actual if row[1] == "found"
    ):
        path = [int(vertex) for vertex in route.split(" -> ")]
        assert (path[0], path[-1]) == plain.requests[request_no] and set(
            pairwise(path)
        ) <= plain.edges
        assert steps <= hops == len(path) - 1


@pytest.mark.query("unanswered_requests")
def test_unanswered_requests(result, plain):
    components = bf.groups(bf.undirected(plain.edges))
    expected = []
    for request_no, (status, path) in plain.answers(
        plain.nodes, plain.edges, math.inf
    ).items():
        src, dst = plain.requests[request_no]
        if status != "no_path":
            reason = "too_far" if path else status
        elif src not in components or dst not in components:
            reason = "off_road"
        else:
            reason = "one_way" if dst in components[src] else "other_network"
        if not path or len(path) > 11:
            expected.append((request_no, src, dst, reason, hops_and_route(path)[0]))
    assert_rows_equal(result, expected)
