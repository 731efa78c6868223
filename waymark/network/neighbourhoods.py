"""K-hop neighbourhood metrics: reach and local betweenness centrality.

Searching from every vertex would shuffle the whole graph a hundred times over. Instead, each cell is extended with
a halo of the edges reachable from the vertices it owns, and runs its searches in memory. Joins are used for cells
whose halo makes them too large for one task, and for vertices near a hub. All three strategies are exact.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.network import kernels
from waymark.network.cells import SMALL_CELL_EDGES, partition_edges
from waymark.network.hubs import (
    HubSplit,
    accumulate_dependencies,
    build_path_count_seeds,
)
from waymark.operators.graph import (
    HUB_DEGREE,
    drop_incident_edges,
    explode_endpoints,
    find_hubs,
)
from waymark.plans.layout import repartition_by_keys, union_all
from waymark.plans.workspace import materialize, materialize_with_count
from waymark.routing import balls
from waymark.routing.fewest_hops import MAX_HOPS

# Maximum size of a cell plus its halo for one task, as a multiple of the cell capacity.
_RIM_ALLOWANCE = 8


@dataclass(frozen=True)
class _Areas:
    """Cells and their halos as ``(cell, src, dst, own)`` rows. A cell searches from each ``src`` flagged ``own``."""

    vertices: DataFrame
    fitting: DataFrame
    oversized: DataFrame | None = None


def reach_by_hops(
    edges: DataFrame,
    origins: DataFrame,
    max_hops: int = MAX_HOPS,
    hub_degree: int = HUB_DEGREE,
    positions: DataFrame | None = None,
    capacity: int = SMALL_CELL_EDGES,
) -> DataFrame:
    """Count the vertices first reached at each hop from each distinct origin ``id``, with a running total."""
    arcs = balls.store_arcs(edges)
    if (hubs := find_hubs(arcs, hub_degree)) is None:
        areas = _build_areas(
            arcs.filter("along").selectExpr("id AS src", "next AS dst"),
            positions,
            max_hops,
            capacity,
        )
        counts = _count_reached_per_hop(
            areas, arcs, materialize(origins.select("id").distinct()), max_hops
        )
    else:
        counts = HubSplit(edges, hubs, max_hops).rings(materialize(origins))
    return counts.withColumn(
        "n_reached", F.sum("n_new").over(Window.partitionBy("origin").orderBy("hops"))
    )


def compute_reach_counts(
    edges: DataFrame,
    positions: DataFrame | None = None,
    radius: int = MAX_HOPS,
    capacity: int = SMALL_CELL_EDGES,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return ``(id, reach)``: the exact number of vertices within ``radius`` hops, including the vertex itself."""
    edges, hub_split, areas = _prepare_search_inputs(
        edges, positions, radius, capacity, hub_degree
    )
    counts = [
        areas.vertices.withColumn("reach", F.lit(1)),
        _compute_area_measure(areas.fitting, radius, "reach"),
    ]
    if areas.oversized is not None:
        seeds = balls.build_forward_seeds(_get_owned_vertices(areas.oversized))
        labels = balls.grow(seeds, balls.store_arcs(edges), radius, balls.keep_distance)
        counts.append(labels.groupBy("root").count().toDF("id", "reach"))
    if hub_split:
        counts.append(
            hub_split.rings(hub_split.near)
            .groupBy("origin")
            .sum("n_new")
            .toDF("id", "reach")
        )
    return union_all(counts).groupBy("id").agg(F.max("reach").alias("reach"))


def betweenness(
    edges: DataFrame,
    positions: DataFrame | None = None,
    radius: int = 6,
    capacity: int = SMALL_CELL_EDGES,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return ``(id, betweenness)``: the fraction of shortest paths via a vertex, summed over pairs within ``radius``."""
    edges, hub_split, areas = _prepare_search_inputs(
        edges, positions, radius, capacity, hub_degree
    )
    contributions = [
        areas.vertices.withColumn("betweenness", F.lit(0.0)),
        _compute_area_measure(areas.fitting, radius, "betweenness"),
    ]
    if areas.oversized is not None:
        arcs = balls.store_arcs(edges)
        labels = balls.grow(
            build_path_count_seeds(_get_owned_vertices(areas.oversized)),
            arcs,
            radius,
            balls.keep_count,
            wide=True,
        )
        contributions += accumulate_dependencies(
            labels.withColumn("weight", F.lit(1.0)), arcs, radius
        )
    if hub_split:
        # Round because contributions that cancel out leave floating-point error where the sum should be 0.
        by_vertex = union_all(hub_split.dependencies()).groupBy("id")
        contributions.append(
            by_vertex.agg(F.round(F.sum("betweenness"), 10).alias("betweenness"))
        )
    return (
        union_all(contributions)
        .groupBy("id")
        .agg(F.sum("betweenness").alias("betweenness"))
    )


def _prepare_search_inputs(
    edges: DataFrame,
    positions: DataFrame | None,
    radius: int,
    capacity: int,
    hub_degree: int,
) -> tuple[DataFrame, HubSplit | None, _Areas]:
    """Return the hub-free edges, the hub searches (if any), and areas for the vertices that reach no hub."""
    edges = materialize(edges.select("src", "dst"))
    if (hubs := find_hubs(explode_endpoints(edges), hub_degree)) is None:
        return edges, None, _build_areas(edges, positions, radius, capacity)
    hub_split = HubSplit(edges, hubs, radius)
    hub_free_edges = materialize(drop_incident_edges(edges, hubs))
    near_hubs = materialize(hub_split.near.selectExpr("id AS src", "true AS near"))
    areas = _build_areas(hub_free_edges, positions, radius, capacity)

    def exclude_near_hub_sources(df: DataFrame | None) -> DataFrame | None:
        return df and df.join(near_hubs, "src", "left").selectExpr(
            "cell", "src", "dst", "own AND near IS NULL AS own"
        )

    return (
        hub_free_edges,
        hub_split,
        _Areas(
            explode_endpoints(edges),
            exclude_near_hub_sources(areas.fitting),
            exclude_near_hub_sources(areas.oversized),
        ),
    )


def _build_areas(
    edges: DataFrame, positions: DataFrame | None, radius: int, capacity: int
) -> _Areas:
    cells = partition_edges(edges, positions, capacity)
    vertices = cells.vertices.select("id")
    uncut_edges = cells.edges.filter("NOT cut").select(
        "cell", "src", "dst", F.lit(True).alias("own")
    )
    if not cells.any_cut:
        return _Areas(vertices, uncut_edges)

    cut_edges = cells.edges.filter("cut").select("src", "dst")
    members = cells.vertices.filter("cut")
    seeds = balls.build_forward_seeds(members.filter("portal"), root="cell")
    halos = balls.grow(
        seeds,
        balls.store_arcs(cut_edges),
        max(radius - 1, 0),
        balls.keep_distance,
        wide=True,
    )
    owners = members.groupBy("id").agg(
        F.min("cell").alias("cell"), F.lit(True).alias("own")
    )
    area_vertices = union_all(
        [
            owners,
            halos.select("id", F.col("root").alias("cell"), F.lit(False).alias("own")),
        ]
    )
    tails = area_vertices.groupBy("cell", F.col("id").alias("src")).agg(
        F.some("own").alias("own")
    )
    areas = materialize(tails.join(cut_edges, "src"))
    exceeds_limit = F.col("count") > _RIM_ALLOWANCE * capacity
    oversized_cells, n_oversized = materialize_with_count(
        areas.groupBy("cell").count().filter(exceeds_limit)
    )
    fitting = uncut_edges.unionByName(areas.join(oversized_cells, "cell", "left_anti"))
    return _Areas(
        vertices,
        fitting,
        areas.join(oversized_cells, "cell", "left_semi") if n_oversized else None,
    )


def _get_owned_vertices(areas: DataFrame) -> DataFrame:
    return areas.filter("own").select(F.col("src").alias("id")).distinct()


def _count_reached_per_hop(
    areas: _Areas, arcs: DataFrame, origins: DataFrame, radius: int
) -> DataFrame:
    """Return ``(origin, hops, n_new)`` for the distinct origins, searching from each in the area that owns it."""

    def search_area(area: pa.Table) -> pa.Table:
        subgraph = kernels.Piece(area["src"].to_numpy(), area["dst"].to_numpy())
        sources = np.unique(subgraph.tails[area["own"].to_numpy()])
        counts = np.zeros((len(sources), radius + 1), np.int64)
        visited = np.zeros(max(kernels.MAX_SLOTS, subgraph.size), bool)
        for start, stop in subgraph.batches(len(sources)):
            frontiers = [np.arange(stop - start) * subgraph.size + sources[start:stop]]
            for level in range(1, radius + 1):
                visited[frontiers[-1]] = True
                dst_slots = subgraph.follow(frontiers[-1])[1]
                frontiers.append(np.unique(dst_slots[~visited[dst_slots]]))
                counts[start:stop, level] = np.bincount(
                    frontiers[-1] // subgraph.size, minlength=stop - start
                )
            visited[np.concatenate(frontiers)] = False
        source_indices, hops = counts.nonzero()
        return pa.table(
            {
                "origin": subgraph.ids[sources[source_indices]],
                "hops": np.int32(hops),
                "n_new": counts[source_indices, hops],
            }
        )

    flagged_edges = areas.fitting.join(
        origins.selectExpr("id AS src", "true AS asked"), "src", "left"
    )
    by_cell = repartition_by_keys(
        flagged_edges.selectExpr(
            "cell", "src", "dst", "own AND asked IS NOT NULL AS own"
        ),
        "cell",
    )
    partial_counts = [
        origins.selectExpr("id AS origin", "0 AS hops", "1L AS n_new"),
        by_cell.groupBy("cell").applyInArrow(
            search_area, "origin long, hops int, n_new long"
        ),
    ]
    if areas.oversized is not None:
        seeds = balls.build_forward_seeds(
            _get_owned_vertices(areas.oversized).join(origins, "id", "left_semi")
        )
        labels = balls.grow(seeds, arcs, radius, balls.keep_distance).filter("hops > 0")
        partial_counts.append(
            labels.groupBy(F.col("root").alias("origin"), "hops").agg(
                F.count("*").alias("n_new")
            )
        )
    return union_all(partial_counts)


def _compute_area_measure(areas: DataFrame, radius: int, measure: str) -> DataFrame:
    """Search from each area's owned vertices to compute their ``reach`` or their ``betweenness`` contributions."""
    is_betweenness = measure == "betweenness"

    def search_area(area: pa.Table) -> pa.Table:
        subgraph = kernels.Piece(area["src"].to_numpy(), area["dst"].to_numpy())
        sources = np.unique(subgraph.tails[area["own"].to_numpy()])
        reach, dependency = kernels.compute_reach_and_dependencies(
            subgraph, sources, radius, is_betweenness
        )
        return pa.table(
            (
                [subgraph.ids, dependency]
                if is_betweenness
                else [subgraph.ids[sources], reach]
            ),
            ["id", measure],
        )

    schema = f"id long, {measure} {'double' if is_betweenness else 'long'}"
    return (
        repartition_by_keys(areas, "cell")
        .groupBy("cell")
        .applyInArrow(search_area, schema)
    )
