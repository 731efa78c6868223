import math
from itertools import pairwise

import pytest

from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, create_df, collect_rows
from tests.support.graphs import (
    create_edges_df,
    create_graph,
    sample_vertex_pairs,
    make_street_grid,
)
from waymark.routing.fewest_hops import (
    Router,
    batch_routes,
    concat_tied_routes,
    format_routes,
    find_shortest_paths,
)


def tied_paths(edges, pairs, max_hops):
    adjacency = bf.build_adjacency(edges)
    paths_by_pair = {}
    for src, dst in pairs:
        if shortest_path := bf.best_paths(
            adjacency, src, math.inf if max_hops is None else max_hops
        ).get(dst):
            paths_by_pair[src, dst] = [
                list(path)
                for path in bf.find_simple_paths(
                    adjacency, src, dst, len(shortest_path) - 1
                )
            ]
    return paths_by_pair


def shortest_path_rows(paths_by_pair):
    return [
        (*pair, len(paths[0]) - 1, paths[0], len(paths))
        for pair, paths in paths_by_pair.items()
    ]


@pytest.mark.parametrize("max_hops", [0, 3, None])
def test_best_paths_respect_hop_limit(spark, max_hops):
    edges, _ = make_street_grid(seed=1)
    pairs = [*sample_vertex_pairs(edges, 200), (920, 920)]
    result_df = Router(create_graph(spark, edges), max_hops).best_paths(
        create_edges_df(spark, pairs).repartition(3)
    )
    assert_rows_equal(result_df, shortest_path_rows(tied_paths(edges, pairs, max_hops)))


def test_paths_with_hubs_match_brute_force(spark):
    edges, _ = make_street_grid(seed=2)
    vertices = sorted(bf.get_vertices(edges))
    edges |= (
        {(1000, v) for v in vertices[0::7]}
        | {(v, 1000) for v in vertices[1::5]}
        | {(1000, -1000)}
    )
    edges |= {(-1000, v) for v in vertices[2::6]} | {(v, -1000) for v in vertices[3::9]}
    pairs = [
        *sample_vertex_pairs(edges, 300),
        (1000, 1000),
        (1000, -1000),
        (-1000, 1000),
        (1000, 903),
        (903, -1000),
    ]
    router = Router(create_graph(spark, edges), max_hops=5, hub_degree=9)
    expected = tied_paths(edges, pairs, 5)

    assert_rows_equal(router.hubs, [(1000,), (-1000,)])
    assert_rows_equal(
        router.best_paths(create_edges_df(spark, pairs)), shortest_path_rows(expected)
    )
    expected_tied_rows = [
        (*pair, len(path) - 1, path)
        for pair, paths in expected.items()
        for path in paths
    ]
    assert_rows_equal(
        router.tied_paths(create_edges_df(spark, pairs)), expected_tied_rows
    )


def test_default_limit_is_ten_hops_inclusive_and_every_request_has_status(spark):
    requests_df = create_df(
        spark,
        [(0, 10), (0, 10), (0, 11), (1, 0), (3, 3), (0, 99), (99, 99)],
        "src long, dst long",
    )
    assert_rows_equal(
        batch_routes(create_graph(spark, set(pairwise(range(12)))), requests_df),
        [
            *[(0, 10, "found", 10, list(range(11)), 1)] * 2,
            (0, 11, "no_path", None, None, None),
            (1, 0, "no_path", None, None, None),
            (3, 3, "found", 0, [3], 1),
            (0, 99, "unknown_node", None, None, None),
            (99, 99, "unknown_node", None, None, None),
        ],
    )


def test_tied_routes_are_concatenated_in_string_order(spark):
    paths_df = find_shortest_paths(
        create_graph(spark, {(1, 2), (2, 3), (1, 10), (10, 3)}),
        create_edges_df(spark, [(1, 3)]),
    )
    result_df = concat_tied_routes(format_routes(paths_df), ["src"])
    assert collect_rows(result_df) == [(1, 2, "1 -> 10 -> 31 -> 2 -> 3")]


def test_rejects_negative_max_hops(spark):
    with pytest.raises(ValueError, match="max_hops"):
        Router(create_graph(spark, {(1, 2)}), max_hops=-1)
