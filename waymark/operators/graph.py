"""The directed road graph as a pair of DataFrames."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.geo import distance_between
from waymark.operators.nodes import (
    attach_coordinates,
    nodes_to_vertices,
    deduplicate_nodes,
)
from waymark.operators.ways import (
    OnewayMatch,
    directed_edges,
    build_road_edges,
    select_roads,
    explode_way_refs,
    explode_way_segments,
)
from waymark.plans.workspace import materialize, materialize_with_count, write_table
from waymark.sources.store import get_published_path, publishing

# Minimum degree for a vertex to count as a hub. Real junctions are far below this threshold.
HUB_DEGREE = 128


@dataclass(frozen=True)
class Graph:
    """A directed graph with one ``vertices`` row per ``id`` and one ``edges`` row per ``(src, dst)`` between them."""

    vertices: DataFrame
    edges: DataFrame

    def save(self, path: str, **extra_tables: DataFrame) -> "Graph":
        """Atomically overwrite the graph and any ``extra_tables`` at ``path``, and return the saved graph."""
        spark = self.edges.sparkSession
        with publishing(spark, path) as directory:
            for name, df in {
                "vertices": self.vertices,
                "edges": self.edges,
                **extra_tables,
            }.items():
                write_table(df, f"{directory}/{name}")
        return Graph.load(spark, path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Graph":
        directory = get_published_path(spark, path)
        return Graph(
            spark.read.parquet(f"{directory}/vertices"),
            spark.read.parquet(f"{directory}/edges"),
        )


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs."""
    return edges.select("src", "dst").distinct()


def find_missing_refs(
    roads: DataFrame, nodes: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Return the ``id`` of each ref with no matching node, as a materialized table.

    The result is small, and materializing it exposes its size to Spark, so joins avoid shuffling the large side.
    If ``n_partitions`` is set, the ids are repartitioned into that many partitions before grouping.
    """
    ids = (
        explode_way_refs(roads)
        .selectExpr("id", "false AS is_node")
        .union(nodes.selectExpr("id", "true"))
    )
    ids = ids.repartition(n_partitions, "id") if n_partitions else ids
    return materialize(
        ids.groupBy("id")
        .agg(F.expr("max(is_node) AS is_node"))
        .filter("NOT is_node")
        .select("id")
    )


def drop_incident_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop edges whose ``src`` or ``dst`` is in ``ids``."""
    remaining = edges.join(ids.toDF("src"), "src", "left_anti").join(
        ids.toDF("dst"), "dst", "left_anti"
    )
    return remaining.select(edges.columns)


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that ``src < dst``."""
    ordered_endpoints = {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    return edges.filter(F.col("src") != F.col("dst")).withColumns(ordered_endpoints)


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions."""
    other_cols = [name for name in links.columns if name not in ("src", "dst")]
    return links.select(
        F.expr("stack(2, src, dst, dst, src) AS (src, dst)"), *other_cols
    )


def explode_endpoints(edges: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each edge into two rows, one per endpoint ``id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"), *keep_cols)


def select_road_vertices(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes that are an endpoint of at least one edge."""
    return nodes.join(explode_endpoints(edges).distinct(), "id", "left_semi")


def edge_lengths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add endpoint coordinates and ``length_m``, dropping edges with an endpoint that has no matching node."""
    return attach_coordinates(edges, nodes).withColumn("length_m", distance_between())


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, in_degree, out_degree)`` for every edge endpoint."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (id, leaves)")
    return endpoints.groupBy("id").agg(
        F.count_if(~F.col("leaves")).alias("in_degree"),
        F.count_if("leaves").alias("out_degree"),
    )


def find_hubs(endpoints: DataFrame, hub_degree: int = HUB_DEGREE) -> DataFrame | None:
    """Return the ids that occur at least ``hub_degree`` times in ``endpoints``, or ``None`` if there are none."""
    hubs, n_hubs = materialize_with_count(
        endpoints.groupBy("id")
        .count()
        .filter(F.col("count") >= hub_degree)
        .select("id")
    )
    return hubs if n_hubs else None


def degree_histogram(graph: Graph) -> DataFrame:
    """Count vertices per ``(in_degree, out_degree)``, with the smallest vertex id as an example."""
    degrees = graph.vertices.join(compute_degrees(graph.edges), "id", "left")
    degree_cols = [
        F.coalesce(name, F.lit(0)).cast("int").alias(name)
        for name in ("in_degree", "out_degree")
    ]
    return degrees.groupBy(*degree_cols).agg(
        F.count("*").alias("n_vertices"), F.min("id").alias("min_id")
    )


def build_road_graph(
    nodes: DataFrame,
    ways: DataFrame,
    vertices: Literal["all", "road"] = "all",
    lengths: bool = False,
    oneway: OnewayMatch = "first",
    order_by: Column | str = "read_no",
) -> Graph:
    """Build the routing graph. A ref with no matching node splits its road at that point.

    Vertices are all nodes, or only edge endpoints if ``vertices="road"``. If ``lengths`` is set, vertices
    include the coordinates of their latest row by ``order_by``, and edges include ``length_m``.
    """
    if vertices not in ("all", "road"):
        raise ValueError(f"vertices must be 'all' or 'road', not {vertices!r}")
    roads = select_roads(ways, oneway).select("refs", "oneway")
    if lengths:
        all_vertices = nodes_to_vertices(
            deduplicate_nodes(nodes, order_by), coords=True
        )
        edges = edge_lengths(
            deduplicate_edges(build_road_edges(roads)), all_vertices
        ).select("src", "dst", "length_m")
    else:
        all_vertices = nodes_to_vertices(nodes).distinct()
        edges = deduplicate_edges(
            directed_edges(
                drop_incident_edges(
                    explode_way_segments(roads), find_missing_refs(roads, nodes)
                )
            )
        )
    return Graph(
        (
            select_road_vertices(edges, all_vertices)
            if vertices == "road"
            else all_vertices
        ),
        edges,
    )
