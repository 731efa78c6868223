"""Test network structure queries against reference graph algorithms."""

import math
from collections import Counter, defaultdict

import pytest

from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, collect_rows


def get_places_by_amenity(dataset, amenity):
    return [
        (place_id, vertex)
        for place_id, place_amenity, vertex in dataset.places
        if place_amenity == amenity
    ]


@pytest.mark.query("weak_components")
def test_weak_components(result, plain):
    components = set(bf.groups(bf.undirected(plain.edges)).values())
    expected = [
        (v, min_id, len(members))
        for members in components
        for min_id in [min(members)]
        for v in members
    ]
    assert_rows_equal(result, expected)


@pytest.mark.query("strong_components")
def test_strong_components(result, plain):
    assert_rows_equal(result, bf.strong_component_rows(plain.edges))


@pytest.mark.query("dead_end_branches")
def test_dead_end_branches(result, plain):
    assert_rows_equal(result, bf.branch_rows(plain.edges))


@pytest.mark.query("critical_links")
def test_critical_links(result, plain):
    assert_rows_equal(result, bf.bridge_rows(plain.edges))


@pytest.mark.query("local_betweenness")
def test_local_betweenness(result, plain):
    assert_rows_equal(result, bf.betweenness(plain.edges, 6).items())


@pytest.mark.query("approx_reach_counts")
def test_reach_counts_are_exact_without_hubs(result, plain):
    expected = [
        (vertex, len(bf.best_paths(plain.after, vertex, 10)))
        for vertex in bf.get_vertices(plain.edges)
    ]
    assert_rows_equal(result, expected)


@pytest.mark.query("street_assembly")
def test_street_assembly(result, plain):
    named_roads = [road for road in plain.roads if road.tag("name")]
    ids_by_name_and_node = defaultdict(list)
    for road in named_roads:
        for ref in set(road.refs) - {None}:
            ids_by_name_and_node[road.tag("name"), ref].append(road.id)
    streets = bf.groups(
        {
            (a, b)
            for road_ids in ids_by_name_and_node.values()
            for a in road_ids
            for b in road_ids
        }
    )
    members = {road.id: streets.get(road.id, {road.id}) for road in named_roads}
    expected = [
        (road.id, road.tag("name"), min(members[road.id]), len(members[road.id]))
        for road in named_roads
    ]
    assert_rows_equal(result, expected)


@pytest.mark.query("road_pagerank")
def test_road_pagerank(result, plain):
    vertices = bf.get_vertices(plain.edges)
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(20):
        dangling_mass, incoming = (
            sum(scores[vertex] for vertex in vertices if not plain.after[vertex]),
            Counter(),
        )
        for src, dst in plain.edges:
            incoming[dst] += scores[src] / len(plain.after[src])
        scores = {
            v: 0.15 / len(vertices)
            + 0.85 * (incoming[v] + dangling_mass / len(vertices))
            for v in vertices
        }
    assert_rows_equal(result, scores.items())


@pytest.mark.query("balanced_graph_partition")
def test_regions_are_balanced_with_small_edge_cut(result, plain):
    assignments = collect_rows(result)
    edges = bf.undirected(plain.edges)
    regions = dict(assignments)

    assert len(assignments) == len(regions) and regions.keys() == bf.get_vertices(edges)
    assert set(regions.values()) == set(range(16))
    assert max(Counter(regions.values()).values()) == math.ceil(len(regions) / 16)
    if len(regions) >= 1000:
        assert sum(regions[a] != regions[b] for a, b in edges) / len(edges) <= (
            0.15 if len(regions) < 10000 else 0.06
        )


@pytest.mark.query("nearest_clinic")
def test_nearest_clinic(result, plain):
    sources = {
        vertex: place_id
        for place_id, vertex in sorted(
            get_places_by_amenity(plain, "clinic"), reverse=True
        )
    }
    nearest = bf.dijkstra(plain.lengths, sources)
    expected = [
        (vertex, *nearest.get(vertex, (None, None))[::-1])
        for vertex in bf.get_vertices(plain.lengths)
    ]
    assert_rows_equal(result, expected)


@pytest.mark.query("clinic_service_areas")
def test_clinic_service_areas(result, plain):
    adjacency = bf.build_adjacency(plain.lengths)
    expected = []
    for clinic, src in get_places_by_amenity(plain, "clinic"):
        reached = bf.dijkstra(plain.lengths, {src: 0}, adjacency)
        for limit in (250, 500, 1000):
            area = {vertex for vertex, (cost, _) in reached.items() if cost <= limit}
            expected.append(
                (
                    clinic,
                    limit,
                    len(area),
                    sum(vertex in area for *_, vertex in plain.places),
                )
            )
    assert_rows_equal(result, expected)


@pytest.mark.query("facility_distance_matrix")
def test_facility_distance_matrix(result, plain):
    adjacency = bf.build_adjacency(plain.lengths)
    expected = []
    for school, src in get_places_by_amenity(plain, "school"):
        reached = bf.dijkstra(plain.lengths, {src: 0}, adjacency)
        costs = [
            (clinic, reached[vertex][0])
            for clinic, vertex in get_places_by_amenity(plain, "clinic")
            if vertex in reached
        ]
        expected += [(school, clinic, cost) for clinic, cost in costs if cost <= 2000]
    assert_rows_equal(result, expected)
