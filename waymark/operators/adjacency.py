"""Adjacency lists, as ``(id, neighbors)`` DataFrames and as text.

An adjacency list has one row per node by definition. Graph searches use edge rows instead, which can be
split across partitions regardless of a node's degree.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.arrays import array_tail
from waymark.operators.ways import build_road_edges, get_terminal_nodes
from waymark.plans.layout import union_all


def build_adjacency_list(edges: DataFrame, terminals: DataFrame) -> DataFrame:
    """Collect the distinct successors of each edge source and terminal ``id``. Dead ends get an empty list."""
    successors = union_all(
        [edges.select(F.col("src").alias("id"), "dst"), terminals.select("id")]
    )
    return successors.groupBy("id").agg(F.collect_set("dst").alias("neighbors"))


def collect_vertex_neighbors(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Collect the distinct successors of each vertex, keeping vertices that have none."""
    adjacency = edges.groupBy(F.col("src").alias("id")).agg(
        F.collect_set("dst").alias("neighbors")
    )
    return vertices.join(adjacency, "id", "left").select(
        "id", F.coalesce("neighbors", F.array()).alias("neighbors")
    )


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency lists into one ``(src, dst)`` row per neighbor."""
    return adjacency.select(
        F.col("id").alias("src"), F.explode("neighbors").alias("dst")
    )


def sort_adjacency(adjacency: DataFrame) -> DataFrame:
    """Sort the rows by ``id`` in ascending numeric order."""
    return adjacency.orderBy("id")


def sort_neighbors(
    adjacency: DataFrame,
    order: Literal["numeric", "text"] = "numeric",
    output_col: str = "neighbors",
) -> DataFrame:
    """Sort each neighbor list numerically or lexicographically (10 before 9) into ``output_col``."""
    sort_types = {"numeric": "array<long>", "text": "array<string>"}
    if order not in sort_types:
        raise ValueError(f"order must be 'numeric' or 'text', not {order!r}")
    sorted_neighbors = F.sort_array(F.col("neighbors").cast(sort_types[order]))
    return adjacency.withColumn(output_col, sorted_neighbors.cast("array<long>"))


def format_adjacency(adjacency: DataFrame) -> DataFrame:
    """Return ``(id, value)``, where ``value`` is the line ``<id> <neighbor> ...``, or just the id for a dead end."""
    line = F.concat_ws(
        " ", F.col("id").cast("string"), F.col("neighbors").cast("array<string>")
    )
    return adjacency.select("id", line.alias("value"))


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse lines produced by :func:`format_adjacency` back into ``(id, neighbors)``."""
    ids = lines.select(F.split("value", " ").cast("array<long>").alias("ids"))
    return ids.select(F.get("ids", 0).alias("id"), array_tail("ids").alias("neighbors"))


def build_adjacency_lines(
    roads: DataFrame, include_ids: DataFrame | None = None
) -> DataFrame:
    """Build ``(id, value)`` adjacency lines, optionally only for ``include_ids``. Refs are not checked against nodes."""
    edges = build_road_edges(roads)
    terminals = get_terminal_nodes(roads)
    if include_ids is not None:
        edges = edges.join(
            include_ids.select(F.col("id").alias("src")), "src", "left_semi"
        )
        terminals = terminals.join(include_ids, "id", "left_semi")
    return format_adjacency(sort_neighbors(build_adjacency_list(edges, terminals)))
