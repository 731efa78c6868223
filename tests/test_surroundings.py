"""Tests for pruning a stored graph to the subgraph needed to route a batch of requests."""

from itertools import pairwise

import pytest

from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.graphs import (
    create_edges_df,
    create_graph,
    sample_vertex_pairs,
    make_street_grid,
)
from waymark.routing.fewest_hops import Router
from waymark.routing.surroundings import RangePartitionedGraph
from waymark.sources import store

pytestmark = pytest.mark.usefixtures("tiny_jobs")

STREETS, _ = make_street_grid(seed=2, side=9)
EDGES = STREETS | bf.undirected(pairwise(range(1000, 2000)))


@pytest.fixture(scope="module")
def roads(spark, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, "ROWS_PER_RANGE", 150)
        return RangePartitionedGraph(
            create_graph(spark, EDGES), str(tmp_path_factory.mktemp("roads"))
        )


def test_subgraph_routes_match_full_graph(spark, roads):
    requests = create_edges_df(
        spark,
        [
            *sample_vertex_pairs(STREETS, 12),
            (1500, 1505),
            (1600, 1606),
            (920, 920),
            (5000, 1000),
        ],
    )
    expected = collect_rows(Router(create_graph(spark, EDGES), 5).answer(requests))
    assert_rows_equal(Router(roads.around(requests, 5), 5).answer(requests), expected)


def test_only_nearby_range_partitions_are_scanned(spark, roads, monkeypatch):
    scanned, original_scan = set(), store.Table._scan

    def scan_spy(table, names, schema):
        scanned.update(names)
        return original_scan(table, names, schema)

    monkeypatch.setattr(store.Table, "_scan", scan_spy)
    subgraph = roads.around(create_edges_df(spark, [(1500, 1502)]), 2)
    assert_rows_equal(
        subgraph.edges, [(1500, 1499), (1500, 1501), (1501, 1502), (1503, 1502)]
    )
    assert len(scanned) <= 4 < 12 <= len(roads.arcs.read().inputFiles())


def test_empty_batch_returns_no_edges(spark, roads):
    assert roads.around(create_edges_df(spark, []), 10).edges.isEmpty()


@pytest.mark.parametrize("busy", [False, True])
def test_subgraph_is_extracted_only_for_small_batches(spark, roads, monkeypatch, busy):
    monkeypatch.setattr("waymark.routing.surroundings.BUSY_RANGE_REQUESTS", 1)
    pairs = [(src, src + 2) for src in range(1000, 1900 if busy else 1030, 10)]
    requests = create_edges_df(spark, pairs)
    router = roads.router(requests, 2)

    assert (
        set(router.arcs.inputFiles()) == set(roads.arcs.read().inputFiles())
    ) == busy
    assert_rows_equal(
        router.answer(requests),
        [(src, dst, "found", 2, [src, src + 1, dst], 1) for src, dst in pairs],
    )
