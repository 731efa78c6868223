"""Road distances to and between places such as clinics and schools.

``cells`` holds the road edges with their lengths, and ``places`` holds ``(place_id, amenity, vertex_id)`` rows
snapped to the road network. Places snapped to the same vertex share a search.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.network.cells import CELL_EDGES, Cells, partition_edges
from waymark.network.flood import compute_costs_within_limit, find_nearest_sources
from waymark.operators.roadmap import RoadMap


def build_distance_cells(road_map: RoadMap, capacity: int = CELL_EDGES) -> Cells:
    """Partition the edges of known length into cells, using length as the edge cost."""
    return partition_edges(
        road_map.measured_edges.withColumnRenamed("length_m", "cost"),
        road_map.positions,
        capacity,
    )


def find_nearest_facility(cells: Cells, places: DataFrame, amenity: str) -> DataFrame:
    """Return ``(id, place_id, distance_m)`` for each vertex's nearest place of type ``amenity``.

    Distance is measured from the place to the vertex. Unreachable vertices get nulls.
    """
    sources = (
        _filter_by_amenity(places, amenity, "id")
        .groupBy("id")
        .agg(F.min("place_id").alias("source"))
    )
    nearest = (
        cells.vertices.select("id")
        .distinct()
        .join(find_nearest_sources(cells, sources), "id", "left")
    )
    return nearest.toDF("id", "place_id", "distance_m")


def compute_service_areas(
    cells: Cells, places: DataFrame, amenity: str, limits_m: Sequence[int]
) -> DataFrame:
    """Return the ``n_vertices`` and ``n_places`` reachable by road, per place of type ``amenity`` and ``limit_m``."""
    facilities = _filter_by_amenity(places, amenity, "root")
    reachable = compute_costs_within_limit(
        cells, facilities.select("root").distinct(), max(limits_m)
    )
    with_place_counts = reachable.join(
        places.groupBy(F.col("vertex_id").alias("id")).count(), "id", "left"
    )
    in_range = with_place_counts.withColumn(
        "limit_m", F.explode(F.lit(list(limits_m)))
    ).filter("cost <= limit_m")
    areas = in_range.groupBy("root", "limit_m").agg(
        F.count("*").alias("n_vertices"), F.sum("count").alias("n_places")
    )
    return facilities.join(areas, "root").drop("root")


def compute_distance_matrix(
    cells: Cells, places: DataFrame, from_amenity: str, to_amenity: str, limit_m: float
) -> DataFrame:
    """Return ``(from_id, to_id, distance_m)`` from each ``from_amenity`` to each ``to_amenity`` within ``limit_m``."""
    origins = _filter_by_amenity(places, from_amenity, "root").withColumnRenamed(
        "place_id", "from_id"
    )
    targets = _filter_by_amenity(places, to_amenity, "id").withColumnRenamed(
        "place_id", "to_id"
    )
    costs = compute_costs_within_limit(
        cells,
        origins.select("root").distinct(),
        limit_m,
        targets.select("id").distinct(),
    )
    return (
        costs.join(origins, "root")
        .join(targets, "id")
        .select("from_id", "to_id", F.col("cost").alias("distance_m"))
    )


def _filter_by_amenity(places: DataFrame, amenity: str, vertex_col: str) -> DataFrame:
    snapped = places.filter(
        (F.col("amenity") == amenity) & F.col("vertex_id").isNotNull()
    )
    return snapped.select("place_id", F.col("vertex_id").alias(vertex_col))
