"""Small test graphs that cover corner cases of the graph algorithms."""

import random
from itertools import pairwise

from tests.support.brute_force import get_vertices
from tests.support.compare import create_df
from waymark.operators.graph import Graph


def make_street_grid(seed: int, side: int = 7) -> tuple[set, dict]:
    """Return the edges and vertex positions of a street grid with missing and one-way streets.

    The graph also has dead ends, an isolated self-loop and a disconnected chain.
    Vertex ids are shuffled, so their order is independent of position.
    """
    rng = random.Random(seed)
    ids = rng.sample(range(-20, 400), side * side)
    edges = set()
    for index, vertex in enumerate(ids):
        right = ids[index + 1 : index + 2] if (index + 1) % side else []
        below = ids[index + side : index + side + 1]
        for neighbour in right + below:
            edges |= rng.choice(
                [
                    set(),
                    set(),
                    {(vertex, neighbour)},
                    {(neighbour, vertex)},
                    *[{(vertex, neighbour), (neighbour, vertex)}] * 5,
                ]
            )
    dead_end_edges = list(pairwise([ids[0], 901, 902, 903]))
    edges |= {
        *dead_end_edges,
        *((b, a) for a, b in dead_end_edges),
        (ids[-1], 910),
        (910, 911),
        (920, 920),
        (930, 931),
        (931, 932),
    }
    positions = {
        vertex: (0.001 * (index // side), 0.001 * (index % side))
        for index, vertex in enumerate(ids[:-2])
    }
    return edges, positions


def create_edges_df(spark, edges):
    return create_df(spark, sorted(edges), "src long, dst long")


def create_links_df(spark, edges):
    return create_edges_df(
        spark, {(min(edge), max(edge)) for edge in edges if edge[0] != edge[1]}
    )


def create_positions_df(spark, positions: dict):
    return create_df(
        spark,
        [(vertex, *coords) for vertex, coords in positions.items()],
        "id long, lat double, lon double",
    )


def create_graph(spark, edges) -> Graph:
    return Graph(
        create_df(spark, [(vertex,) for vertex in get_vertices(edges)], "id long"),
        create_edges_df(spark, edges),
    )


def sample_vertex_pairs(edges, count: int, seed: int = 0) -> list:
    vertices = sorted(get_vertices(edges))
    return random.Random(seed).sample(
        [(a, b) for a in vertices for b in vertices], count
    )
