"""Nearest-neighbour joins on the globe.

Positions are converted to 3D Cartesian coordinates and bucketed into cubic boxes, so the poles and the antimeridian
need no special handling. Identical positions are deduplicated first. Dense boxes are subdivided, and each query prunes
boxes that cannot contain its nearest sites, which bounds the sites scanned per box regardless of density.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.geo import (
    EARTH_RADIUS_M,
    to_cartesian,
    haversine_m,
    is_valid_coordinate,
)
from waymark.functions.tags import first_tag
from waymark.operators.graph import symmetrize_links, select_road_vertices
from waymark.operators.nodes import deduplicate_nodes
from waymark.operators.roadmap import RoadMap
from waymark.plans.joins import skew_aware_join
from waymark.plans.layout import repartition_by_keys, union_all
from waymark.plans.workspace import materialize, materialize_with_count

# Boxes with more sites than this are subdivided rather than scanned.
MAX_SITES_PER_BOX = 128

_AXES = ("x", "y", "z")
_POSITION_COLUMNS = ["lat", "lon"]
_BOX_SHRINK_FACTOR = 8
# Exceeds the rounding error of coordinates in metres. Also the box size at which subdivision stops.
_TOLERANCE_M = 1e-6


def find_knn_candidates(
    queries: DataFrame,
    sites: DataFrame,
    radius_m: float,
    k: int = 1,
    box_sites: int = MAX_SITES_PER_BOX,
) -> DataFrame:
    """Return ``(lat, lon, site_id, distance_m)`` for a superset of each query position's ``k`` nearest sites.

    The ``(id, lat, lon)`` sites within the radius (inclusive) are ranked by distance, with ties broken by id.
    """
    id_rank = F.row_number().over(Window.partitionBy(*_POSITION_COLUMNS).orderBy("id"))
    eligible_sites = (
        sites.select("id", *_POSITION_COLUMNS, id_rank.alias("place"))
        .filter(F.col("place") <= k)
        .drop("place")
    )
    points = _prepare_site_points(materialize(eligible_sites))

    box_size = 2 * (radius_m + _TOLERANCE_M)
    probes = _build_initial_probes(queries, radius_m + _TOLERANCE_M, box_size)
    candidate_dfs = []
    parent_key = _site_box_key(box_size)
    if points.groupBy(parent_key).count().filter(F.col("count") > box_sites).isEmpty():
        return _filter_within_radius(
            probes.join(points.withColumn("box", parent_key), "box"), radius_m
        )
    while True:
        is_dense = (F.col("sites") > box_sites) & (box_size > _TOLERANCE_M)
        boxes, n_dense = materialize_with_count(
            _boxes(points, parent_key, _site_box_key(box_size)), is_dense
        )
        if n_dense or candidate_dfs:
            probes, n_dense = materialize_with_count(
                _refine_probes(probes, boxes, k), is_dense
            )
        leaf_probes = probes.filter(~is_dense) if n_dense else probes
        candidate_dfs.append(
            leaf_probes.join(points.withColumn("box", _site_box_key(box_size)), "box")
        )
        if not n_dense:
            break
        probes = probes.filter(is_dense)
        parent_key = _site_box_key(box_size)
        box_size = box_size / _BOX_SHRINK_FACTOR
    return _filter_within_radius(union_all(candidate_dfs), radius_m)


def find_sites_within_radius(
    queries: DataFrame,
    sites: DataFrame,
    radius_m: float,
    box_sites: int = MAX_SITES_PER_BOX,
) -> DataFrame:
    """Return ``(lat, lon, site_id, distance_m)`` for each query position and every site within the radius (inclusive).

    Dense boxes are salted into buckets of about ``box_sites`` sites to spread the scan across tasks.
    """
    box_size = 2 * (radius_m + _TOLERANCE_M)
    points = _prepare_site_points(sites).withColumn("box", _site_box_key(box_size))
    dense_boxes = materialize(
        points.groupBy("box")
        .agg(F.ceil(F.count("*") / box_sites).alias("shares"))
        .filter("shares > 1")
    )
    n_buckets = F.coalesce("shares", F.lit(1))
    salted_points = points.join(dense_boxes, "box", "left").withColumn(
        "share", F.pmod(F.xxhash64("site_id"), n_buckets)
    )
    probes = _build_initial_probes(queries, radius_m + _TOLERANCE_M, box_size).join(
        dense_boxes, "box", "left"
    )
    probes = probes.withColumn("share", F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return _filter_within_radius(
        repartition_by_keys(probes, "box", "share").join(
            salted_points, ["box", "share"]
        ),
        radius_m,
    )


def _prepare_site_points(sites: DataFrame) -> DataFrame:
    points = sites.select("id", *_POSITION_COLUMNS).withColumns(
        to_cartesian(EARTH_RADIUS_M)
    )
    return points.toDF(*[f"site_{name}" for name in points.columns])


def _filter_within_radius(candidates: DataFrame, radius_m: float) -> DataFrame:
    """Keep candidates within the radius, recomputing the sites' Cartesian coordinates to avoid shuffling them."""
    site_coords = to_cartesian(EARTH_RADIUS_M, "site_")
    nearby = candidates.filter(
        _euclidean_norm([F.col(axis) - site_coords[axis] for axis in _AXES])
        <= F.col("reach")
    )
    distance = haversine_m(
        F.col("lat"), F.col("lon"), F.col("site_lat"), F.col("site_lon")
    )
    return nearby.select(
        *_POSITION_COLUMNS, "site_id", distance.alias("distance_m")
    ).filter(F.col("distance_m") <= radius_m)


def _site_box_key(box_size: float) -> Column:
    return F.xxhash64(*[F.floor(F.col(f"site_{axis}") / box_size) for axis in _AXES])


def _euclidean_norm(offsets: list[Column]) -> Column:
    return F.sqrt(reduce(add, [offset * offset for offset in offsets]))


def _build_initial_probes(
    queries: DataFrame, radius_m: float, box_size: float
) -> DataFrame:
    """Pair each distinct query position with every box of size ``box_size`` within its search radius."""
    probes = repartition_by_keys(
        queries.select(*_POSITION_COLUMNS).distinct(), F.hash(*_POSITION_COLUMNS)
    ).withColumns(to_cartesian(EARTH_RADIUS_M))
    for axis in _AXES:
        box_indices = F.sequence(
            F.floor((F.col(axis) - radius_m) / box_size),
            F.floor((F.col(axis) + radius_m) / box_size),
        )
        probes = probes.withColumn(f"box_{axis}", F.explode(box_indices))
    box_key = F.xxhash64(*[f"box_{axis}" for axis in _AXES])
    return probes.select(
        *_POSITION_COLUMNS, *_AXES, F.lit(radius_m).alias("reach"), box_key.alias("box")
    )


def _boxes(points: DataFrame, parent_key: Column, box_key: Column) -> DataFrame:
    """Return the number of sites in each box and their extent along each axis."""
    extent_aggs = [
        agg_fn(f"site_{axis}").alias(f"{agg_fn.__name__}_{axis}")
        for axis in _AXES
        for agg_fn in (F.min, F.max)
    ]
    return points.groupBy(parent_key.alias("parent"), box_key.alias("box")).agg(
        F.count("*").alias("sites"), *extent_aggs
    )


def _refine_probes(probes: DataFrame, boxes: DataFrame, k: int) -> DataFrame:
    """Expand probes to their child boxes and prune those outside the search radius.

    A box with at least ``k`` sites caps the query's search radius at the distance to its farthest corner.
    """
    below_min = [F.col(f"min_{axis}") - F.col(axis) for axis in _AXES]
    above_max = [F.col(axis) - F.col(f"max_{axis}") for axis in _AXES]
    min_distance = _euclidean_norm(
        [F.greatest(low, high, F.lit(0.0)) for low, high in zip(below_min, above_max)]
    )
    max_distance = _euclidean_norm(
        [F.least(low, high) for low, high in zip(below_min, above_max)]
    )

    child_probes = probes.select(
        *_POSITION_COLUMNS, *_AXES, "reach", F.col("box").alias("parent")
    ).join(boxes, "parent")
    upper_bound = F.when(F.col("sites") >= k, max_distance + _TOLERANCE_M)
    probe_bounds = child_probes.select(
        *_POSITION_COLUMNS,
        *_AXES,
        "reach",
        "box",
        "sites",
        min_distance.alias("gap"),
        upper_bound.alias("promise"),
    )
    search_radius = F.least(
        "reach", F.min("promise").over(Window.partitionBy(*_POSITION_COLUMNS))
    )
    return (
        probe_bounds.filter("gap <= reach")
        .withColumn("reach", search_radius)
        .filter("gap <= reach")
        .drop("gap", "promise")
    )


def _select_nearest_site(candidates: DataFrame, keys: list[str]) -> DataFrame:
    nearest = F.min(F.struct("distance_m", "site_id")).alias("best")
    return (
        candidates.groupBy(*keys)
        .agg(nearest)
        .select(*keys, "best.site_id", "best.distance_m")
    )


def snap_places(road_map: RoadMap, radius_m: float = 500.0) -> DataFrame:
    """Snap each amenity to the nearest road vertex within the radius.

    Returns ``(place_id, amenity, vertex_id, snap_m)``. The last two columns are null if no vertex is in range.
    """
    nodes = deduplicate_nodes(
        road_map.nodes.select(
            "id", "read_no", *_POSITION_COLUMNS, first_tag("amenity").alias("amenity")
        )
    )
    places = materialize(
        nodes.filter(is_valid_coordinate() & F.col("amenity").isNotNull()).select(
            "id", "amenity", *_POSITION_COLUMNS
        )
    )
    sites = select_road_vertices(road_map.links, road_map.positions)
    snapped = skew_aware_join(
        places,
        _select_nearest_site(
            find_knn_candidates(places, sites, radius_m), _POSITION_COLUMNS
        ),
        _POSITION_COLUMNS,
        "left",
    )
    return snapped.drop(*_POSITION_COLUMNS).toDF(
        "place_id", "amenity", "vertex_id", "snap_m"
    )


def find_near_misses(
    links: DataFrame, positions: DataFrame, radius_m: float = 5.0
) -> DataFrame:
    """Return ``(id, near_id, gap_m)`` for each dead end within the radius of a road node other than its neighbour."""
    node_degrees = (
        symmetrize_links(links)
        .groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("n_links"), F.min("dst").alias("neighbour"))
    )
    sites = materialize(node_degrees.join(positions, "id"))
    dead_ends = sites.filter("n_links = 1")
    # Use k=3 because the two nearest sites may be the dead end itself and its neighbour.
    candidates = dead_ends.join(
        find_knn_candidates(dead_ends, sites, radius_m, k=3), _POSITION_COLUMNS
    )
    return _select_nearest_site(
        candidates.filter("site_id NOT IN (id, neighbour)"), ["id"]
    ).toDF("id", "near_id", "gap_m")
