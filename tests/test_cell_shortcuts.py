"""Tests for the shortcut index on a graph partitioned into cells."""

from itertools import pairwise

import pytest

from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.graphs import (
    create_edges_df,
    create_graph,
    create_positions_df,
    sample_vertex_pairs,
    make_street_grid,
)
from waymark.routing import shortcuts
from waymark.routing.shortcuts import ShortcutIndex

pytestmark = pytest.mark.usefixtures("tiny_jobs")

EDGES, POSITIONS = make_street_grid(seed=3)


def test_partitioned_build_gives_same_index_without_global_pass_per_level(
    spark, tmp_path, monkeypatch
):
    edges_df = create_edges_df(
        spark,
        {
            *bf.undirected(pairwise([-7, 2**40, 3, 4, -7])),
            (3, 5),
            (8, 9),
            (9, 10),
            (6, 6),
        },
    )
    global_index = ShortcutIndex.build(edges_df, str(tmp_path / "whole"))
    monkeypatch.setattr(
        shortcuts,
        "_mark_removed",
        lambda *_: pytest.fail("a level went over the whole graph"),
    )
    partitioned_index = ShortcutIndex.build(
        edges_df, str(tmp_path / "divided"), create_positions_df(spark, {})
    )
    assert_rows_equal(
        partitioned_index.edges.drop("cell"),
        collect_rows(global_index.edges.drop("cell")),
    )


def test_routes_have_fewest_hops_across_cell_boundaries(spark, tmp_path):
    graph = create_graph(spark, EDGES)
    pairs = [*sample_vertex_pairs(EDGES, 400), (920, 920)]
    adjacency = bf.build_adjacency(EDGES)
    index = ShortcutIndex.build(
        graph.edges, str(tmp_path), create_positions_df(spark, POSITIONS), capacity=50
    )
    index_edges = collect_rows(index.edges.select("src", "dst", "cell"))
    routes = index.routes(graph.vertices, create_edges_df(spark, pairs)).collect()

    assert len({edge[:2] for edge in index_edges}) == len(index_edges) and {0, 1} <= {
        cell for *_, cell in index_edges
    }
    expected_paths = [
        (src, dst, bf.best_paths(adjacency, src).get(dst)) for src, dst in pairs
    ]
    assert_rows_equal(
        [(r.src, r.dst, r.hops) for r in routes],
        [(a, b, path and len(path) - 1) for a, b, path in expected_paths],
    )
    for route in (route for route in routes if route.path):
        assert (route.path[0], route.path[-1], len(route.path) - 1) == (
            route.src,
            route.dst,
            route.hops,
        )
        assert set(pairwise(route.path)) <= EDGES


def test_upward_searches_that_meet_within_a_cell_stay_local(
    spark, tmp_path, monkeypatch
):
    shuffled_seed_counts = []
    original_climb = ShortcutIndex._climb

    def spy_climb(index, seeds_df):
        shuffled_seed_counts.append(seeds_df.count())
        return original_climb(index, seeds_df)

    monkeypatch.setattr(ShortcutIndex, "_climb", spy_climb)
    monkeypatch.setattr(shortcuts, "PAIRS_PER_TASK", 2)
    graph = create_graph(spark, bf.undirected(pairwise(range(1024))))
    pairs = [(0, 1023), (5, 5), (12, 777), (12, 13)]
    index = ShortcutIndex.build(
        graph.edges, str(tmp_path), create_positions_df(spark, {})
    )
    routes = collect_rows(
        index.routes(graph.vertices, create_edges_df(spark, pairs)).select(
            "path", "steps"
        )
    )

    assert sorted(path for path, _ in routes) == [
        list(range(src, dst + 1)) for src, dst in sorted(pairs)
    ]
    assert max(steps for _, steps in routes) <= 20 and shuffled_seed_counts == [0]
