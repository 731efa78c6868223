"""Queries that build roads, adjacency lists and the routing graph from the parsed map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.arrays import array_length
from waymark.functions.tags import first_tag
from waymark.functions.text import join_values
from waymark.operators import adjacency, graph
from waymark.operators.nodes import nodes_to_vertices, deduplicate_nodes
from waymark.operators.ways import (
    ROAD_KEY,
    filter_highways,
    flag_oneway,
    build_road_edges,
)
from waymark.plans.workspace import materialize, new_scratch_path
from waymark.queries.views import MAP_VIEWS_SQL, adjacency_sql, distance_sql, tag_sql
from waymark.sources.dataset import Dataset
from waymark.sources.text import read_text_lines, write_text_parts


def road_ways(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the way rows that are roads, with one-way flags based on the first ``oneway`` tag and on any such tag."""
    roads_df = filter_highways(Dataset(spark, sf_dir).ways)
    flagged_df = flag_oneway(
        flag_oneway(roads_df, "first", "oneway_first"), "any", "oneway_any"
    )
    enriched_df = flagged_df.withColumns(
        {"highway": first_tag(ROAD_KEY), "n_refs": array_length("refs")}
    )
    return enriched_df.select(
        "read_no", "way_id", "highway", "n_refs", "oneway_first", "oneway_any"
    )


ROAD_WAYS_SQL = f"""{MAP_VIEWS_SQL}
SELECT read_no, way_id, {tag_sql('highway')} AS highway, coalesce(len(refs), 0)::INT AS n_refs,
       oneway AS oneway_first,
       len([t FOR t IN list_zip(tag_keys, tag_vals) IF t[1] = 'oneway' AND t[2] = 'yes']) > 0 AS oneway_any
FROM all_roads"""


def road_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every directed segment of every road row, with its source way and its position in that way."""
    return build_road_edges(Dataset(spark, sf_dir).map.road_rows).select(
        "read_no", "way_id", "seq", "backward", "src", "dst"
    )


ROAD_SEGMENTS_SQL = (
    f"{MAP_VIEWS_SQL} SELECT read_no, way_id, seq, backward, src, dst FROM all_steps"
)


def adjacency_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the adjacency list as text in ascending ID order, and return its numbered lines."""
    lines_df = read_text_lines(spark, _publish_adjacency(spark, sf_dir))
    vertex_id = F.substring_index("value", " ", 1).cast("long")
    return lines_df.select(
        vertex_id.alias("id"), "line_no", F.col("value").alias("line")
    )


ADJACENCY_LIST_SQL = f"""{MAP_VIEWS_SQL}
SELECT id, row_number() OVER (ORDER BY id) - 1 AS line_no, line FROM ({adjacency_sql('all')})"""


def adjacency_file_to_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct the edge table using only the adjacency list's text output."""
    return adjacency.adjacency_to_edges(
        adjacency.parse_adjacency(spark.read.text(_publish_adjacency(spark, sf_dir)))
    )


ADJACENCY_FILE_TO_EDGES_SQL = f"{MAP_VIEWS_SQL} SELECT DISTINCT src, dst FROM all_steps"


def road_graph_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the vertex and edge tables used for routing, and return the saved edges."""
    return Dataset(spark, sf_dir).map.graph.save(new_scratch_path(spark, "graph")).edges


ROAD_GRAPH_BUILD_SQL = f"{MAP_VIEWS_SQL} SELECT src, dst FROM edges"


def vertex_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each node's successors in numeric and lexicographic order, including nodes with no successors."""
    road_graph = Dataset(spark, sf_dir).map.graph
    neighbors_df = adjacency.sort_neighbors(
        adjacency.collect_vertex_neighbors(road_graph.vertices, road_graph.edges)
    )
    return adjacency.sort_neighbors(neighbors_df, "text", "by_text").select(
        "id",
        F.size("neighbors").alias("n_neighbors"),
        join_values(F.col("neighbors")).alias("by_number"),
        join_values(F.col("by_text")).alias("by_text"),
    )


VERTEX_NEIGHBORS_SQL = f"""{MAP_VIEWS_SQL}
SELECT id, count(dst)::INT AS n_neighbors, coalesce(string_agg(dst, ' ' ORDER BY dst), '') AS by_number,
       coalesce(string_agg(dst, ' ' ORDER BY dst::VARCHAR), '') AS by_text
FROM nodes LEFT JOIN edges ON src = id GROUP BY id"""


def latest_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate nodes across overlapping extracts, returning each node's last-read coordinates and row count."""
    return deduplicate_nodes(Dataset(spark, sf_dir).nodes).select(
        "id", "lat", "lon", "n_rows"
    )


LATEST_NODES_SQL = f"""{MAP_VIEWS_SQL}
SELECT id, lat, lon, n_rows FROM nodes JOIN (SELECT id, count(*) AS n_rows FROM node_rows GROUP BY id) USING (id)"""


def road_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nodes that are an endpoint of any edge, with their latest coordinates."""
    dataset = Dataset(spark, sf_dir)
    return graph.select_road_vertices(
        dataset.map.graph.edges,
        nodes_to_vertices(deduplicate_nodes(dataset.nodes), coords=True),
    )


ROAD_VERTICES_SQL = f"""{MAP_VIEWS_SQL}
SELECT id, lat, lon FROM nodes WHERE id IN (SELECT unnest([src, dst]) FROM edges)"""


def edge_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every edge with its endpoint coordinates and great-circle length."""
    dataset = Dataset(spark, sf_dir)
    lengths_df = graph.edge_lengths(
        graph.deduplicate_edges(build_road_edges(dataset.map.road_rows)),
        deduplicate_nodes(dataset.nodes),
    )
    return lengths_df.select(
        "src", "dst", "src_lat", "src_lon", "dst_lat", "dst_lon", "length_m"
    )


EDGE_LENGTHS_SQL = f"""{MAP_VIEWS_SQL}
SELECT src, dst, a.lat AS src_lat, a.lon AS src_lon, b.lat AS dst_lat, b.lon AS dst_lon,
       {distance_sql('a', 'b')} AS length_m
FROM edges JOIN nodes a ON a.id = src JOIN nodes b ON b.id = dst"""


def degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count vertices by in-degree and out-degree to summarize unused nodes, sinks and junctions."""
    return graph.degree_histogram(Dataset(spark, sf_dir).map.graph)


DEGREE_DISTRIBUTION_SQL = f"""{MAP_VIEWS_SQL}
SELECT in_degree, out_degree, count(*) AS n_vertices, min(id) AS min_id
FROM (SELECT id, (SELECT count(*)::INT FROM edges WHERE dst = id) AS in_degree,
                 (SELECT count(*)::INT FROM edges WHERE src = id) AS out_degree FROM nodes)
GROUP BY ALL"""


def _publish_adjacency(spark: SparkSession, sf_dir: str) -> str:
    lines_df = materialize(
        adjacency.build_adjacency_lines(Dataset(spark, sf_dir).map.road_rows)
    )
    return write_text_parts(lines_df, new_scratch_path(spark, "adjacency"), ["id"])
