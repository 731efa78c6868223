"""A road map and the derived views that most jobs use as input."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.graph import (
    Graph,
    drop_incident_edges,
    build_road_graph,
    deduplicate_edges,
    edge_lengths,
    canonicalize_edges,
    find_missing_refs,
)
from waymark.operators.nodes import get_node_positions, nodes_to_vertices
from waymark.operators.ways import (
    select_roads,
    deduplicate_ways,
    explode_way_refs,
    explode_way_segments,
)
from waymark.plans.layout import pinned, repartition_by_keys


@dataclass(frozen=True)
class RoadMap:
    """Flattened nodes and ways before deduplication: ids may repeat, and ``read_no`` orders the rows."""

    nodes: DataFrame
    ways: DataFrame

    @contextmanager
    def pinned(self) -> Iterator["RoadMap"]:
        """Yield this map with node coordinates and tags partitioned by id and cached, so its views share one shuffle."""
        with pinned(
            self.nodes.select("id", "read_no", "lat", "lon", "tag_keys", "tag_vals"),
            "id",
        ) as nodes:
            yield RoadMap(nodes, self.ways)

    @cached_property
    def vertices(self) -> DataFrame:
        """The distinct node ids."""
        return nodes_to_vertices(self.nodes).distinct()

    @cached_property
    def positions(self) -> DataFrame:
        """``(id, lat, lon)`` for the nodes whose latest row has valid coordinates."""
        return get_node_positions(self.nodes)

    @cached_property
    def road_rows(self) -> DataFrame:
        """All way rows that are roads, without deduplicating by id."""
        return select_roads(self.ways)

    @cached_property
    def roads(self) -> DataFrame:
        """The latest row of each way, filtered to roads."""
        return select_roads(deduplicate_ways(self.ways))

    @cached_property
    def graph(self) -> Graph:
        """The directed graph built from all road rows, restricted to existing nodes."""
        return build_road_graph(self.nodes, self.ways)

    @cached_property
    def measured_edges(self) -> DataFrame:
        """``(src, dst, length_m)`` for the graph edges with valid coordinates at both endpoints.

        Both directions of a segment have the same length, so they are joined to the positions as a single row.
        """
        segments = explode_way_segments(self.road_rows).selectExpr(
            "least(src, dst) AS src",
            "greatest(src, dst) AS dst",
            "src <= dst OR NOT oneway AS up",
            "src > dst OR (src < dst AND NOT oneway) AS down",
        )
        unique_segments = (
            repartition_by_keys(segments, "src")
            .groupBy("src", "dst")
            .agg(F.max("up").alias("up"), F.max("down").alias("down"))
        )
        both_directions = "stack(2, src, dst, up, dst, src, down) AS (src, dst, open)"
        return (
            edge_lengths(unique_segments, self.positions)
            .selectExpr(both_directions, "length_m")
            .filter("open")
            .drop("open")
        )

    @cached_property
    def links(self) -> DataFrame:
        """The undirected edges: distinct node pairs ``src < dst`` connected by a road segment."""
        segments = canonicalize_edges(
            explode_way_segments(self.road_rows.select("refs"))
        )
        return deduplicate_edges(
            drop_incident_edges(segments, find_missing_refs(self.road_rows, self.nodes))
        )

    @cached_property
    def road_refs(self) -> DataFrame:
        """The distinct ids referenced by any road row, including those with no matching node."""
        return explode_way_refs(self.road_rows).select("id").distinct()

    @cached_property
    def road_positions(self) -> DataFrame:
        """The positions of the nodes referenced by any road row."""
        return self.positions.join(self.road_refs, "id", "left_semi")
