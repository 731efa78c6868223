"""Queries on road network structure and facility reachability."""

from pyspark.sql import DataFrame, SparkSession

from waymark.network import neighbourhoods
from waymark.network.cells import Cells
from waymark.network.components import assemble_streets, connected_components
from waymark.network.pagerank import pagerank
from waymark.network.regions import assign_balanced_regions
from waymark.network.strong import strongly_connected_components
from waymark.network.weak_spots import find_branches, find_bridges
from waymark.plans.workspace import materialize
from waymark.queries.views import MAP_VIEWS_SQL
from waymark.routing import facilities
from waymark.sources.dataset import Dataset
from waymark.spatial.nearest import snap_places


def weak_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find weakly connected components, labelled by their minimum node ID. Small ones are isolated subnetworks."""
    return connected_components(Dataset(spark, sf_dir).map.links)


def strong_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find strongly connected components and flag whether each has outgoing and incoming edges."""
    road_map = Dataset(spark, sf_dir).map
    return strongly_connected_components(road_map.graph.edges, road_map.positions)


def street_assembly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each named road to the street it belongs to."""
    return assemble_streets(Dataset(spark, sf_dir).map.roads)


def dead_end_branches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the nodes on dead-end branches and where each branch joins the network."""
    road_map = Dataset(spark, sf_dir).map
    return find_branches(road_map.links, road_map.positions)


def critical_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find bridges (links whose removal disconnects a component) and the node count on each side."""
    road_map = Dataset(spark, sf_dir).map
    return find_bridges(road_map.links, road_map.positions)


def balanced_graph_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition the graph into 16 equally sized regions with a small edge cut."""
    road_map = Dataset(spark, sf_dir).map
    return assign_balanced_regions(road_map.links, road_map.positions)


def road_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each road node's PageRank using 20 iterations."""
    road_map = Dataset(spark, sf_dir).map
    return pagerank(road_map.graph.edges, positions=road_map.positions)


def local_betweenness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the fewest-hop routes of at most six edges through each road node to identify local bottlenecks."""
    road_map = Dataset(spark, sf_dir).map
    return neighbourhoods.betweenness(road_map.graph.edges, road_map.positions)


def approx_reach_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the nodes reachable from each road node within the router's ten-hop limit."""
    road_map = Dataset(spark, sf_dir).map
    return neighbourhoods.compute_reach_counts(road_map.graph.edges, road_map.positions)


def origin_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the nodes reachable from each request origin at each hop distance, up to ten."""
    dataset = Dataset(spark, sf_dir)
    origins_df = (
        dataset.requests.select("src")
        .toDF("id")
        .distinct()
        .join(dataset.map.vertices, "id", "left_semi")
    )
    return neighbourhoods.reach_by_hops(
        dataset.map.graph.edges, origins_df, positions=dataset.map.positions
    )


ORIGIN_REACH_SQL = f"""{MAP_VIEWS_SQL}
SELECT origin, hops, count(*) AS n_new, (sum(count(*)) OVER (PARTITION BY origin ORDER BY hops))::BIGINT AS n_reached
FROM (SELECT src AS origin, min(hops) AS hops FROM walks GROUP BY src, dst) GROUP BY origin, hops"""


def nearest_clinic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the nearest clinic for each road node, by road distance from the clinic."""
    nearest_df = facilities.find_nearest_facility(
        *_load_cells_and_places(spark, sf_dir), "clinic"
    )
    return nearest_df.toDF("id", "clinic_id", "distance_m")


def clinic_service_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each clinic's service areas: the nodes and places within 250, 500 and 1,000 metres by road."""
    service_areas_df = facilities.compute_service_areas(
        *_load_cells_and_places(spark, sf_dir), "clinic", (250, 500, 1000)
    )
    return service_areas_df.withColumnRenamed("place_id", "clinic_id")


def facility_distance_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the road distance from each school to each clinic within two kilometres."""
    distances_df = facilities.compute_distance_matrix(
        *_load_cells_and_places(spark, sf_dir), "school", "clinic", 2000.0
    )
    return distances_df.toDF("school_id", "clinic_id", "distance_m")


def _load_cells_and_places(spark: SparkSession, sf_dir: str) -> tuple[Cells, DataFrame]:
    with Dataset(spark, sf_dir).map.pinned() as road_map:
        return facilities.build_distance_cells(road_map), materialize(
            snap_places(road_map)
        )
