"""Shortest-path routing with no hop limit, by hop count, distance or driving time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.tags import first_tag
from waymark.network.cells import CELL_EDGES, Cells, partition_edges
from waymark.network.paths import find_paths_between
from waymark.operators.graph import Graph, edge_lengths, reverse_edges
from waymark.operators.roadmap import RoadMap
from waymark.operators.ways import ROAD_KEY, build_road_edges
from waymark.routing.fewest_hops import MAX_HOPS, PAIR_KEYS, add_route_status

SECONDS_PER_METRE_AT_1_KMH = 3.6


def find_least_cost_routes(
    graph: Graph,
    requests: DataFrame,
    positions: DataFrame | None = None,
    capacity: int = CELL_EDGES,
) -> DataFrame:
    """Return the requests with ``status, cost, path``. Edges must have a non-negative ``cost``.

    Requests with a common endpoint, such as a depot, share one search. If every edge costs 1, ties are broken by
    the numerically smallest path.
    """
    return _route_requests(
        _partition_reversed_edges(graph.edges, positions, capacity),
        graph.vertices,
        requests,
    )


def find_fewest_hop_routes(road_map: RoadMap, requests: DataFrame) -> DataFrame:
    """Return the requests with ``status, hops, path``. There is no hop limit, so ``no_path`` means unreachable."""
    routes = _find_routes_by_cost(
        road_map, road_map.graph.edges.withColumn("cost", F.lit(1.0)), requests, "hops"
    )
    return routes.withColumn("hops", F.col("hops").cast("int"))


def find_shortest_routes(road_map: RoadMap, requests: DataFrame) -> DataFrame:
    """Return the requests with ``status, length_m, path``, using only edges whose endpoints both have a position."""
    return _find_routes_by_cost(
        road_map,
        road_map.measured_edges.withColumnRenamed("length_m", "cost"),
        requests,
        "length_m",
    )


def compute_driving_times(road_map: RoadMap, speeds: DataFrame) -> DataFrame:
    """Return ``(src, dst, travel_s)``, using the highest ``car_kmh`` among each edge's road classes."""
    roads = road_map.road_rows.select(
        "refs", "oneway", first_tag(ROAD_KEY).alias("highway")
    )
    drivable = roads.join(speeds.filter("car_kmh > 0"), "highway")
    edge_speeds = (
        build_road_edges(drivable)
        .groupBy(*PAIR_KEYS)
        .agg(F.max("car_kmh").alias("car_kmh"))
    )
    seconds = SECONDS_PER_METRE_AT_1_KMH * F.col("length_m") / F.col("car_kmh")
    return edge_lengths(edge_speeds, road_map.positions).select(
        *PAIR_KEYS, seconds.alias("travel_s")
    )


def find_fastest_routes(
    road_map: RoadMap, requests: DataFrame, speeds: DataFrame
) -> DataFrame:
    """Return the requests with ``status, travel_s, path``. Road classes without a positive speed are excluded."""
    edges = compute_driving_times(road_map, speeds).withColumnRenamed(
        "travel_s", "cost"
    )
    return _find_routes_by_cost(road_map, edges, requests, "travel_s")


def diagnose_unrouted_requests(
    road_map: RoadMap, requests: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return the requests that have no route within the hop limit, each with the first matching ``reason``.

    ``unknown_node``: an endpoint is not in the map. ``too_far``: a route exists, but it needs ``hops`` edges.
    ``off_road``: an endpoint has no edges. ``other_network``: the endpoints are in different connected components.
    ``one_way``: only one-way restrictions prevent a route.
    """
    cells = _partition_reversed_edges(
        road_map.graph.edges.withColumn("cost", F.lit(1.0)),
        road_map.positions,
        CELL_EDGES,
    )
    failed = _route_requests(cells, road_map.vertices, requests).filter(
        f"cost IS NULL OR cost > {max_hops}"
    )
    for key in PAIR_KEYS:
        failed = failed.join(
            cells.vertices.selectExpr(
                f"id AS {key}", f"network AS {key}_net"
            ).distinct(),
            key,
            "left",
        )
    reason = (
        F.when(F.col("status") == "unknown_node", "unknown_node")
        .when(F.col("status") == "found", "too_far")
        .when(F.isnull("src_net") | F.isnull("dst_net"), "off_road")
        .when(F.col("src_net") != F.col("dst_net"), "other_network")
        .otherwise("one_way")
    )
    return failed.select(
        *requests.columns,
        reason.alias("reason"),
        F.col("cost").cast("int").alias("hops"),
    )


def _partition_reversed_edges(
    edges: DataFrame, positions: DataFrame | None, capacity: int
) -> Cells:
    return partition_edges(
        reverse_edges(edges.filter("src != dst")).select(*PAIR_KEYS, "cost"),
        positions,
        capacity,
    )


def _route_requests(
    reversed_cells: Cells, vertices: DataFrame, requests: DataFrame
) -> DataFrame:
    pairs = requests.select(*PAIR_KEYS).distinct()
    paths = find_paths_between(
        reversed_cells,
        pairs.filter("src != dst").selectExpr("dst AS root", "src AS goal"),
    )
    zero_hop_paths = pairs.filter("src = dst").selectExpr(
        "dst", "src", "0D AS cost", "array(src) AS path"
    )
    return add_route_status(requests, vertices, zero_hop_paths.union(paths))


def _find_routes_by_cost(
    road_map: RoadMap, edges: DataFrame, requests: DataFrame, cost_col: str
) -> DataFrame:
    routes = find_least_cost_routes(
        Graph(road_map.vertices, edges), requests, road_map.positions
    )
    return routes.withColumnRenamed("cost", cost_col)
