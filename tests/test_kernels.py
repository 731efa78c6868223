"""The routines that run inside a task, on random graphs."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import brute_force as bf
from waymark.network import kernels

vertex_strategy = st.integers(-3, 11)
weight_strategy = st.sampled_from([0.0, 1.0, 2.0, 5.0, 500.0])
graph_strategy = st.dictionaries(
    st.tuples(vertex_strategy, vertex_strategy),
    weight_strategy,
    min_size=1,
    max_size=40,
)
hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def make_piece(edges):
    return kernels.Piece(*np.array(list(edges)).T)


def partition(ids, roots):
    return {frozenset(ids[roots == root].tolist()) for root in roots}


@hypothesis_settings
@given(graph_strategy)
def test_relax_finds_the_nearest_source(costs):
    piece = make_piece(costs)
    starts = np.arange(0, piece.size, 4)
    seeds = (starts, np.zeros(len(starts)), -piece.ids[starts])
    best, mark = kernels.relax_edges(
        piece,
        np.array(list(costs.values())),
        seeds,
        np.array([np.inf]),
        np.array([-1]),
        True,
    )

    found = {
        v: (cost, source)
        for v, cost, source in zip(piece.ids, best, mark)
        if cost < np.inf
    }
    assert found == bf.dijkstra(costs, {v: -v for v in piece.ids[starts]})


@hypothesis_settings
@given(graph_strategy)
def test_connect_and_strong_roots_find_the_components(edges):
    piece = make_piece(edges)
    strong = np.array(bf.strong_component_rows(edges))

    assert partition(
        piece.ids,
        kernels.label_connected_components(piece.tails, piece.heads, piece.size),
    ) == set(bf.groups(edges).values())
    assert partition(piece.ids, kernels.find_scc_roots(piece)) == partition(
        strong[:, 0], strong[:, 1]
    )


@hypothesis_settings
@given(graph_strategy.map(bf.undirected).filter(bool))
def test_peel_leaves_the_core_and_sharing_out_keeps_the_labels(links):
    piece = make_piece(links)

    assert set(piece.ids[kernels.prune_leaves(piece, np.zeros(piece.size, bool))]) == {
        row[0] for row in bf.branch_rows(links)
    }
    labels = np.arange(piece.size) ** 2 // 9
    assert (
        sorted(kernels.assign_labels_by_bisection(piece.tails, piece.heads, labels))
        == labels.tolist()
    )


@hypothesis_settings
@given(graph_strategy, st.integers(1, 4))
def test_sweep_counts_reach_and_dependencies(edges, radius):
    piece = make_piece(edges)
    after = bf.build_adjacency(edges)
    expected = bf.betweenness(edges, radius)
    reach, dependency = kernels.compute_reach_and_dependencies(
        piece, np.arange(piece.size), radius, scores=True
    )

    assert reach.tolist() == [len(bf.best_paths(after, v, radius)) for v in piece.ids]
    assert np.allclose(dependency, [expected[v] for v in piece.ids])
