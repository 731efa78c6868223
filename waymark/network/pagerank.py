"""PageRank: the probability that a random walk visits each vertex."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.network.cells import CELL_EDGES, Cells, partition_edges
from waymark.operators.graph import compute_degrees
from waymark.plans.joins import anti_join, skew_aware_join
from waymark.plans.layout import pinned, repartition_by_keys, union_all
from waymark.plans.workspace import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

_STEPS_PER_PLAN = 5

# Maximum halo size per task, as a multiple of the cell capacity.
_RIM_ALLOWANCE = 4


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    positions: DataFrame | None = None,
    capacity: int = CELL_EDGES,
) -> DataFrame:
    """Return ``(id, score)`` after a fixed number of iterations, redistributing sink mass uniformly.

    Each iteration propagates the scores one hop and adds the same amount to every vertex. The result is therefore a
    weighted sum of walks of length 0, 1, 2, ... from a uniform distribution, and only the weights depend on the
    sinks. The walks need no global aggregation between steps, so each cell computes them locally using its halo:
    the outside edges through which a walk can reach it. If the halos are too large, e.g. around a high-degree
    vertex, this falls back to one join per step.
    """
    cells = partition_edges(edges.select("src", "dst"), positions, capacity)
    cell_edges = cells.edges.filter("NOT cut").selectExpr(
        "cell", "src", "dst", "bigint(NULL) AS out_degree"
    )
    if cells.any_cut:
        if (
            edges_with_halo := _add_halo_edges(
                cells.cut_networks(), iterations, capacity
            )
        ) is None:
            return _pagerank_by_joins(
                cells.edges.select("src", "dst"), iterations, damping
            )
        cell_edges = union_all([cell_edges, edges_with_halo])
    by_cell = repartition_by_keys(cell_edges, "cell").groupBy("cell")
    walk_cell = _make_cell_walker(damping)
    sink_stats = by_cell.applyInArrow(
        lambda rows: walk_cell(rows, [0.0] * (iterations + 1))[1],
        "n long, stuck array<double>",
    )
    n_vertices, *sink_mass = sink_stats.agg(
        F.sum("n"), *[F.sum(F.col("stuck")[step]) for step in range(iterations)]
    ).first()
    weights = (
        _compute_walk_weights(n_vertices, sink_mass, iterations, damping)
        if n_vertices
        else []
    )
    return by_cell.applyInArrow(
        lambda rows: walk_cell(rows, weights)[0], "id long, score double"
    )


def _make_cell_walker(
    damping: float,
) -> Callable[[pa.Table, list[float]], tuple[pa.Table, pa.Table]]:
    """Build a function that returns the weighted walk sums of a cell's own vertices and its sink mass per step."""

    def walk_cell(rows: pa.Table, weights: list[float]) -> tuple[pa.Table, pa.Table]:
        edge_rows = rows.filter(rows["src"].is_valid())
        vertex_rows = rows.filter(rows["src"].is_null())
        ids, endpoint_idx = np.unique(
            np.concatenate([edge_rows["src"].to_numpy(), edge_rows["dst"].to_numpy()]),
            return_inverse=True,
        )
        (src, dst), is_uncut = (
            np.split(endpoint_idx, 2),
            edge_rows["out_degree"].null_count > 0,
        )
        local_out_degrees = np.bincount(src, minlength=len(ids))
        edge_weights = damping / (
            local_out_degrees[src] if is_uncut else edge_rows["out_degree"].to_numpy()
        )
        owned_idx = (
            np.arange(len(ids))
            if is_uncut
            else np.searchsorted(ids, vertex_rows["dst"].to_numpy())
        )
        sink_idx = owned_idx[
            (local_out_degrees if is_uncut else vertex_rows["out_degree"].to_numpy())
            == 0
        ]
        mass = np.ones(len(ids))
        scores = np.zeros(len(owned_idx))
        sink_mass = []
        for weight in weights:
            scores += weight * mass[owned_idx]
            sink_mass.append(mass[sink_idx].sum())
            mass = np.bincount(dst, mass[src] * edge_weights, len(ids))
        return pa.table({"id": ids[owned_idx], "score": scores}), pa.table(
            {"n": [len(owned_idx)], "stuck": [sink_mass]}
        )

    return walk_cell


def _add_halo_edges(cells: Cells, depth: int, capacity: int) -> DataFrame | None:
    """Return ``(cell, src, dst, out_degree)`` for each cell's edges and its halo, up to ``depth`` hops upstream.

    Rows with a null ``src`` list the vertices that a cell scores, each with its own out-degree.
    Returns ``None`` if the halos are too large.
    """
    out_degrees = materialize(
        cells.edges.groupBy("src").agg(F.count("*").alias("out_degree"))
    )
    cell_edges, n_edges = materialize_with_count(
        skew_aware_join(cells.edges, out_degrees, "src").drop("cut")
    )
    frontier = cells.vertices.filter("portal").selectExpr("cell", "id AS dst")
    halo_layers = []
    n_halo_edges = 0
    with pinned(cell_edges.withColumnRenamed("cell", "home"), "dst") as edges_by_dst:
        for _ in range(depth):
            incoming, n_incoming = materialize_with_count(
                frontier.join(edges_by_dst, "dst").filter("home != cell").drop("home")
            )
            halo_layers.append(incoming)
            n_halo_edges += n_incoming
            if not n_incoming or n_halo_edges > _RIM_ALLOWANCE * n_edges:
                break
            frontier = anti_join(
                incoming.selectExpr("cell", "src AS dst").distinct(),
                union_all(halo_layers),
                ["cell", "dst"],
            )
    is_oversized = F.col("count") > _RIM_ALLOWANCE * capacity
    if (
        n_halo_edges > _RIM_ALLOWANCE * n_edges
        or halo_layers
        and union_all(halo_layers).groupBy("cell").count().filter(is_oversized).first()
    ):
        drop_materialized(out_degrees, cell_edges, *halo_layers)
        return None
    boundary_owners = (
        cells.vertices.filter("portal").groupBy("id").agg(F.min("cell").alias("cell"))
    )
    owners = (
        cells.vertices.filter("NOT portal")
        .select("id", "cell")
        .union(boundary_owners)
        .toDF("src", "cell")
    )
    vertex_rows = (
        owners.join(out_degrees, "src", "left")
        .fillna(0, "out_degree")
        .withColumnRenamed("src", "dst")
    )
    return union_all([cell_edges, *halo_layers, materialize(vertex_rows)])


def _compute_walk_weights(
    n_vertices: int, stuck: list[float], iterations: int, damping: float
) -> list[float]:
    """Return the weight for each walk length, given the sink mass at each step (``stuck``)."""
    weights = [1 / n_vertices]
    for _ in range(iterations):
        weighted_sink_mass = sum(weight * mass for weight, mass in zip(weights, stuck))
        weights.insert(0, (1 - damping + damping * weighted_sink_mass) / n_vertices)
    return weights


def _pagerank_by_joins(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over materialized edges using joins, batching several walk steps into each query plan."""
    vertices, (n_vertices, n_sinks) = materialize_with_metric(
        compute_degrees(edges), F.expr("array(count(*), count_if(out_degree = 0))")
    )
    transitions = edges.join(vertices.withColumnRenamed("id", "src"), "src").select(
        "src", "dst", (damping / F.col("out_degree")).alias("share")
    )
    # Zero-weight self-loops carry earlier walk columns forward and retain vertices with no incoming edges.
    self_loops = vertices.selectExpr(
        "id AS src", "id AS dst", "0d AS share", "out_degree = 0 AS sink"
    )
    transitions = materialize(union_all([transitions, self_loops]))

    batches = [vertices.select("id", F.lit(1.0).alias("walk_0"))]
    sink_mass = [n_sinks]
    for start_step in range(0, iterations, _STEPS_PER_PLAN):
        walk_cols = [
            f"walk_{step}"
            for step in range(
                start_step, min(start_step + _STEPS_PER_PLAN, iterations) + 1
            )
        ]
        sink_mass_expr = F.array(
            *[F.sum(F.col(name) * F.col("sink").cast("int")) for name in walk_cols[1:]]
        )
        batch, batch_sink_mass = materialize_with_metric(
            _walk(batches[-1], transitions, walk_cols), sink_mass_expr
        )
        batches.append(batch)
        sink_mass += batch_sink_mass

    weights = _compute_walk_weights(n_vertices, sink_mass, iterations, damping)
    terms = {
        f"walk_{step}": weight * F.col(f"walk_{step}")
        for step, weight in enumerate(weights)
    }
    partial_scores = [
        df.select(
            "id",
            sum(terms[name] for name in df.columns if name in terms).alias("score"),
        )
        for df in batches
    ]
    return union_all(partial_scores).groupBy("id").agg(F.sum("score").alias("score"))


def _walk(state: DataFrame, transitions: DataFrame, walk_cols: list[str]) -> DataFrame:
    """Advance the walk from ``walk_cols[0]``, returning a column for each later step and a ``sink`` flag."""
    for step in range(1, len(walk_cols)):
        previous_walks = [
            F.max(F.when(F.col("sink").isNotNull(), F.col(name))).alias(name)
            for name in walk_cols[1:step]
        ]
        joined = (
            state.drop("sink").withColumnRenamed("id", "src").join(transitions, "src")
        )
        state = joined.groupBy(F.col("dst").alias("id")).agg(
            F.max("sink").alias("sink"),
            *previous_walks,
            F.sum(F.col(walk_cols[step - 1]) * F.col("share")).alias(walk_cols[step]),
        )
    return state
