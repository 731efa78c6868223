"""Tests that fewest-hop searches shuffle only the labels they still need."""

from itertools import pairwise
from math import comb

import pytest

from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, create_df
from tests.support.graphs import create_edges_df, create_graph
from waymark.jobs.routes import resumable_route_job
from waymark.operators import ways
from waymark.routing import balls, reports
from waymark.routing.fewest_hops import Router

pytestmark = pytest.mark.usefixtures("tiny_jobs")


def test_routes_and_tie_counts_are_exact_without_reshuffling_settled_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(
        balls, "_advance", lambda *_: pytest.fail("settled labels were shuffled again")
    )
    vertices = {10 * row + column for row in range(7) for column in range(7)}
    grid = bf.undirected(
        (vertex, vertex + step)
        for vertex in vertices
        for step in (1, 10)
        if vertex + step in vertices
    )
    actual = Router(create_graph(spark, grid)).search(
        create_edges_df(spark, [(0, vertex) for vertex in vertices])
    )

    paths = bf.best_paths(bf.build_adjacency(grid), 0, 10).items()
    assert_rows_equal(
        actual,
        [
            (0, dst, len(path) - 1, list(path), comb(len(path) - 1, dst % 10))
            for dst, path in paths
        ],
    )


def test_only_endpoints_of_distant_pairs_are_searched_to_hop_limit(spark, monkeypatch):
    expansions, original_ripple = [], balls.ripple

    def ripple_spy(*args):
        expansions.append(original_ripple(*args))
        return expansions[-1]

    monkeypatch.setattr(balls, "ripple", ripple_spy)
    actual = Router(create_graph(spark, set(pairwise(range(40))))).search(
        create_edges_df(spark, [(10, 16), (20, 27)])
    )
    assert_rows_equal(actual.select("src", "hops"), [(10, 6), (20, 7)])
    assert_rows_equal(expansions[-1].select("root").distinct(), [(20,), (27,)])


def test_find_changed_routes_runs_one_search_for_both_graphs(spark, monkeypatch):
    calls, original_ripple = [], balls.ripple
    monkeypatch.setattr(
        balls, "ripple", lambda *args: calls.append(args) or original_ripple(*args)
    )
    shared_edges = set(pairwise(range(30)))
    old = create_graph(spark, shared_edges | {(0, 9), (29, 30)})
    new = create_graph(spark, shared_edges | {(12, 25)})
    changed = reports.find_changed_routes(
        old, new, create_edges_df(spark, [(0, 9), (1, 9), (10, 26), (29, 30), (9, 0)])
    )

    assert_rows_equal(
        changed.select("src", "old_path", "new_status", "new_path"),
        [
            (0, [0, 9], "found", list(range(10))),
            (10, None, "found", [10, 11, 12, 25, 26]),
            (29, [29, 30], "unknown_node", None),
        ],
    )
    assert len(calls) == 2


@pytest.mark.parametrize("hub_degree", [3, 9], ids=["with hubs", "without"])
def test_distances_do_not_materialize_paths(spark, monkeypatch, hub_degree):
    materialized_cols = set()
    original_materialize = balls.materialize
    monkeypatch.setattr(
        balls,
        "materialize",
        lambda df: materialized_cols.update(df.columns) or original_materialize(df),
    )
    edges = bf.undirected(pairwise(range(16))) | {(2, 5)}
    pairs = [(src, dst) for src in (0, 5, 15, 99) for dst in (*range(16), 99)]
    actual = Router(create_graph(spark, edges), hub_degree=hub_degree).distances(
        create_edges_df(spark, pairs)
    )

    expected_paths = [
        (src, *item)
        for src in (0, 5, 15)
        for item in bf.best_paths(bf.build_adjacency(edges), src, 10).items()
    ]
    assert_rows_equal(
        actual, [(src, dst, len(path) - 1) for src, dst, path in expected_paths]
    )
    assert "hops" in materialized_cols and "path" not in materialized_cols


def test_resumed_job_reuses_stored_graph(spark, tmp_path, monkeypatch):
    requests = create_df(
        spark, [(0, 1, 3), (1, 3, 1)], "request_no long, src long, dst long"
    )
    path = tmp_path / "routes"
    job_args = (
        create_graph(spark, {(1, 2), (2, 3)}),
        requests,
        str(path),
        str(tmp_path / "progress"),
        1,
    )
    assert not resumable_route_job(*job_args, stop_after=0)
    monkeypatch.setattr(
        balls, "store_arcs", lambda *_: pytest.fail("the graph was stored again")
    )
    assert (
        resumable_route_job(*job_args, max_hops=2)
        and path.read_text() == "1 -> 2 -> 3\n"
    )


def test_router_loads_graph_saved_as_edge_list(spark, tmp_path):
    create_graph(spark, {(1, 2), (3, 2)}).save(str(tmp_path))
    assert_rows_equal(Router.load(spark, str(tmp_path)).edges, [(1, 2), (3, 2)])


def test_closed_edges_are_removed_without_a_join(spark, capsys):
    edges = bf.undirected(pairwise(range(5))) | {(4, 5)}
    closed_edges = {(0, 1), (1, 0), (3, 2), (5, 4), (7, 8)}
    router = Router(create_graph(spark, edges)).without(
        create_edges_df(spark, closed_edges)
    )

    assert_rows_equal(router.edges, edges - closed_edges)
    assert_rows_equal(
        router.arcs.filter("against").select("next", "id"), edges - closed_edges
    )
    router.arcs.explain()
    assert "Join" not in capsys.readouterr().out


def test_route_legs_build_directed_edges_only_for_traversed_segments(
    spark, monkeypatch
):
    segment_counts = []
    original_directed_edges = ways.directed_edges
    monkeypatch.setattr(
        ways,
        "directed_edges",
        lambda df: segment_counts.append(df.count()) or original_directed_edges(df),
    )
    streets = [
        ([2, 3], True, "Chute"),
        ([2, 1], True, "Lane"),
        (list(range(50)), False, "High Street"),
    ]
    rows = [
        (n, refs, oneway, ["name"], [name])
        for n, (refs, oneway, name) in enumerate(streets)
    ]
    tags_schema = "tag_keys array<string>, tag_vals array<string>"
    roads = create_df(
        spark, rows, f"read_no long, refs array<long>, oneway boolean, {tags_schema}"
    )
    legs = reports.build_route_legs(
        create_df(
            spark, [(4, 1, [4, 3, 2, 1])], "src long, dst long, path array<long>"
        ),
        roads,
    )

    assert_rows_equal(
        legs.drop("src", "dst"), [(0, "High Street", 4, 2, 2), (1, "Lane", 2, 1, 1)]
    )
    assert segment_counts == [5]
