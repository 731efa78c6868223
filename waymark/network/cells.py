"""Partition a graph into cells of bounded size, for algorithms that would otherwise need one shuffle per hop.

Each edge belongs to exactly one cell. Components that fit in a cell are never split, and small ones share a cell.
Larger components are split along a space-filling curve; a boundary vertex with edges in several cells is a *portal*.
Coordinates only reduce the cut size: results are the same without them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.geo import z_order
from waymark.network.components import find_component_roots
from waymark.operators.graph import symmetrize_links, explode_endpoints
from waymark.plans.layout import add_global_row_numbers, get_shuffle_partitions
from waymark.plans.workspace import materialize, materialize_with_count

# Maximum edges per cell. A full cell uses under 200 MB of task memory.
CELL_EDGES = 1 << 20

# Lower limit for jobs that scan a cell's edges hundreds of times and need more parallelism.
SMALL_CELL_EDGES = 1 << 16

# Components smaller than capacity / _PACKED_FRACTION are bin-packed into shared cells.
_PACKED_FRACTION = 16


@dataclass(frozen=True)
class Cells:
    """A partitioned graph: ``edges`` with a ``cell``, and ``(id, network, cell, portal)`` ``vertices`` for each cell.

    Both have a ``cut`` flag, set for components that span multiple cells; ``any_cut`` is true if any component does.
    """

    edges: DataFrame
    vertices: DataFrame
    any_cut: bool

    def cut_networks(self) -> "Cells":
        """Filter to the components that span multiple cells."""
        return Cells(
            self.edges.filter("cut"), self.vertices.filter("cut"), self.any_cut
        )


def partition_edges(
    edges: DataFrame, positions: DataFrame | None = None, capacity: int = CELL_EDGES
) -> Cells:
    """Partition ``(src, dst, ...)`` edges into cells of at most ``capacity`` edges, preserving other columns."""
    edges = materialize(edges)
    roots = find_component_roots(edges)
    labelled_edges = edges.join(roots.toDF("src", "root"), "src")
    component_sizes = labelled_edges.groupBy("root").agg(
        F.min("src").alias("network"), F.count("*").alias("size")
    )
    cell_assignments, n_cut = materialize_with_count(
        _pack_small_components(component_sizes, capacity), F.col("cut")
    )

    small_components = cell_assignments.filter("NOT cut")
    vertices = materialize(
        roots.join(small_components, "root")
        .drop("root")
        .withColumn("portal", F.lit(False))
    )
    # Join on the lower endpoint so both directions of a street stay adjacent and compress well.
    cell_edges = edges.join(vertices, F.least("src", "dst") == F.col("id")).select(
        *edges.columns, "cell", "cut"
    )
    if n_cut:
        large_components = cell_assignments.filter("cut").drop("cell")
        split_edges = _split_large_components(
            labelled_edges.join(large_components, "root"),
            roots.join(large_components, "root"),
            positions,
            capacity,
        )
        cell_edges = cell_edges.unionByName(split_edges.select(cell_edges.columns))
        vertices = vertices.unionByName(
            materialize(flag_boundary_vertices(split_edges, "network", "cut"))
        )
    return Cells(materialize(cell_edges), vertices, any_cut=n_cut > 0)


def partition_links(
    links: DataFrame, positions: DataFrame | None, capacity: int
) -> Cells:
    """Partition links into cells, treating each link as a unit-cost edge in both directions."""
    return partition_edges(
        symmetrize_links(links.select("src", "dst")).withColumn("cost", F.lit(1.0)),
        positions,
        capacity,
    )


def flag_boundary_vertices(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per vertex and ``cell``, with ``portal`` set if the vertex belongs to multiple cells."""
    cell_vertices = explode_endpoints(edges, "cell", *extra_cols).distinct()
    return cell_vertices.withColumn(
        "portal", F.count("*").over(Window.partitionBy("id")) > 1
    )


def _pack_small_components(component_sizes: DataFrame, capacity: int) -> DataFrame:
    """Assign a negative cell id to each component that fits. Small ones are bin-packed in parallel hash buckets."""
    target_size = max(1, capacity // _PACKED_FRACTION)
    n_buckets = get_shuffle_partitions(component_sizes.sparkSession)
    size = F.col("size")
    bucketed = component_sizes.withColumns(
        {
            "lane": F.pmod(F.hash("network"), F.lit(n_buckets)),
            "room": F.least(size, F.lit(target_size)),
        }
    )
    offset = F.sum("room").over(
        Window.partitionBy("lane").orderBy(size.desc(), "network")
    ) - F.col("room")
    cell = -1 - (
        F.call_function("div", offset, F.lit(target_size)) * n_buckets + F.col("lane")
    )
    return bucketed.select(
        "root", "network", cell.alias("cell"), (size > capacity).alias("cut")
    )


def _split_large_components(
    edges: DataFrame, vertices: DataFrame, positions: DataFrame | None, capacity: int
) -> DataFrame:
    """Sort each component's edges in Z-order, keeping both directions of a link adjacent, and split them into cells."""
    keyed_edges = edges.withColumns(
        {"low": F.least("src", "dst"), "high": F.greatest("src", "dst")}
    )
    sort_keys = ["network", "low", "high", "src"]
    if positions is not None:
        z_values = materialize(
            positions.join(vertices, "id", "left_semi").select(
                "id", z_order().alias("place")
            )
        )
        for endpoint in ("low", "high"):
            keyed_edges = keyed_edges.join(
                z_values.toDF(endpoint, f"{endpoint}_place"), endpoint, "left"
            )
        sort_keys.insert(1, F.least("low_place", "high_place"))
    return add_global_row_numbers(keyed_edges, sort_keys, "cell").withColumn(
        "cell", F.call_function("div", "cell", F.lit(capacity))
    )
