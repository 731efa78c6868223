"""Strongly connected components (SCCs): maximal sets of mutually reachable vertices."""

from dataclasses import replace
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.network import kernels
from waymark.network.cells import CELL_EDGES, Cells, partition_edges
from waymark.network.components import (
    find_component_roots,
    compose_roots,
    label_components,
)
from waymark.network.flood import find_nearest_sources
from waymark.operators.graph import reverse_edges
from waymark.plans.layout import repartition_by_keys
from waymark.plans.workspace import materialize, materialize_with_count


def strongly_connected_components(
    edges: DataFrame, positions: DataFrame | None = None, capacity: int = CELL_EDGES
) -> DataFrame:
    """Return ``(id, component, n_vertices, has_exit, has_entry)`` for every edge endpoint.

    A component with no outgoing or no incoming edges is a sink or a source, unless it spans a whole network.
    """
    edges = materialize(edges.select("src", "dst"))
    roots = _compute_scc_roots(edges, positions, capacity)
    endpoints = _contract_edges(edges, roots).selectExpr(
        "stack(2, src, true, dst, false) AS (root, leaves)"
    )
    connectivity = endpoints.groupBy("root").agg(
        F.some("leaves").alias("has_exit"), F.some(~F.col("leaves")).alias("has_entry")
    )
    labeled = label_components(
        roots.join(materialize(connectivity), "root", "left").fillna(False)
    )
    return labeled.select("id", "component", "n_vertices", "has_exit", "has_entry")


def _compute_scc_roots(
    edges: DataFrame, positions: DataFrame | None, capacity: int
) -> DataFrame:
    """Compute ``(id, root)`` by contracting each cell's local SCCs until every network fits in a single cell.

    Nearly all of a road network contracts in the first iteration. If contraction stalls, for example on a one-way
    cycle larger than a cell, the remaining graph is split by reachability from random pivot vertices.
    """
    levels, prev_n_edges, stalled = [], inf, False
    while True:
        cells = partition_edges(
            edges.withColumn("cost", F.lit(0.0)), positions, capacity
        )
        local_sccs = materialize(_find_local_sccs(cells.edges))
        if not cells.any_cut:
            levels.append(local_sccs.drop("cut"))
            break
        same_scc_pairs = local_sccs.filter("cut").select("id", "root")
        active_edges = cells.edges.filter("cut")
        if stalled:
            pivots, active_edges = _split_by_reachability(cells.cut_networks())
            same_scc_pairs = materialize(same_scc_pairs.union(pivots))
        merged_roots = find_component_roots(same_scc_pairs.toDF("src", "dst"))
        levels.append(local_sccs.filter("NOT cut").drop("cut").union(merged_roots))
        edges, n_edges = materialize_with_count(
            _contract_edges(active_edges, merged_roots)
        )
        if not n_edges:
            break
        stalled = n_edges > prev_n_edges / 2
        prev_n_edges = n_edges

    roots = levels.pop()
    for lower_level in reversed(levels):
        roots = materialize(compose_roots(lower_level, roots))
    return roots


def _find_local_sccs(edges: DataFrame) -> DataFrame:
    def label_cell(cell: pa.Table) -> pa.Table:
        subgraph = kernels.Piece(cell["src"].to_numpy(), cell["dst"].to_numpy())
        cut = np.full(subgraph.size, cell["cut"][0].as_py())
        return pa.table(
            {
                "id": subgraph.ids,
                "root": subgraph.ids[kernels.find_scc_roots(subgraph)],
                "cut": cut,
            }
        )

    return (
        repartition_by_keys(edges, "cell")
        .groupBy("cell")
        .applyInArrow(label_cell, "id long, root long, cut boolean")
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each endpoint with its component root and return the distinct edges between components."""
    with_roots = edges.join(roots.toDF("src", "src_root"), "src").join(
        roots.toDF("dst", "dst_root"), "dst"
    )
    return (
        with_roots.filter("src_root != dst_root")
        .select("src_root", "dst_root")
        .toDF("src", "dst")
        .distinct()
    )


def _split_by_reachability(cells: Cells) -> tuple[DataFrame, DataFrame]:
    """Color each vertex by the minimum hash among its ancestors and the minimum among its descendants.

    If the two match, the vertex is in the same SCC as the pivot vertex with that hash. Return these pairs as
    ``(id, root)``, along with the edges within a color, since an edge between colors cannot be on a cycle.
    """
    hashed = cells.vertices.select("id", F.xxhash64("id").alias("source")).distinct()
    upstream = find_nearest_sources(cells, hashed).select("id", "source")
    downstream = find_nearest_sources(
        replace(cells, edges=reverse_edges(cells.edges)), hashed
    )
    colors = materialize(
        upstream.join(downstream.select("id", F.col("source").alias("sink")), "id")
    )
    pivots = (
        colors.filter("source = sink")
        .join(hashed.toDF("root", "source"), "source")
        .select("id", "root")
    )
    with_src_color = cells.edges.join(colors.toDF("src", "source", "sink"), "src")
    return pivots, with_src_color.join(
        colors.toDF("dst", "source", "sink"), ["dst", "source", "sink"]
    )
