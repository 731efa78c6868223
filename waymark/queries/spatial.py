"""Road geometry and proximity queries on the parsed map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.text import join_values
from waymark.plans.workspace import new_scratch_path
from waymark.queries.views import MAP_VIEWS_SQL, distance_sql, tag_sql
from waymark.sources.dataset import Dataset
from waymark.sources.store import Table
from waymark.spatial import geometry
from waymark.spatial.coverage import estimate_coverage
from waymark.spatial.crossings import find_crossing_segments
from waymark.spatial.nearest import find_near_misses, snap_places
from waymark.spatial.simplify import simplify_lines

SEGMENT_LENGTHS_SQL = f"""{MAP_VIEWS_SQL},
measured AS (
  SELECT way_id, seq, src, dst, {distance_sql('a', 'b')} AS metres
  FROM last_segments LEFT JOIN positions a ON a.id = src LEFT JOIN positions b ON b.id = dst),
lengths AS (SELECT way_id, sum(metres) AS metres FROM measured GROUP BY way_id),
linked AS (
  SELECT id, lat, lon, count(*) AS n_links, min(dst) AS neighbour
  FROM positions JOIN neighbours ON src = id GROUP BY ALL)
"""


def junction_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split roads at junctions to form a compact graph of the network, then store and return its edges."""
    road_map = Dataset(spark, sf_dir).map
    table = Table(spark, new_scratch_path(spark, "stretches"))
    return table.replace(
        geometry.split_roads_at_junctions(road_map.roads, road_map.positions)
    ).read()


JUNCTION_GRAPH_SQL = f"""{SEGMENT_LENGTHS_SQL},
usable AS (SELECT way_id, refs, oneway FROM last_roads WHERE len(refs) >= 2 AND list_count(refs) = len(refs)),
shared AS (SELECT id FROM (SELECT unnest(refs) AS id FROM usable) GROUP BY id HAVING count(*) > 1)
SELECT way_id, piece, arg_min(src, seq) AS src, arg_max(dst, seq) AS dst, count(*)::INT AS n_segments,
       if(count(metres) = count(*), sum(metres), NULL) AS length_m, oneway
FROM (SELECT *, (count(id) FILTER (seq > 0) OVER (PARTITION BY way_id ORDER BY seq))::INT AS piece
      FROM measured JOIN usable USING (way_id) LEFT JOIN shared ON id = src)
GROUP BY way_id, piece, oneway"""


def road_geometries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store each road's polyline and return its length and bounding box."""
    road_map = Dataset(spark, sf_dir).map
    table = Table(spark, new_scratch_path(spark, "geometries"))
    return (
        table.replace(geometry.build_road_lines(road_map.roads, road_map.positions))
        .read()
        .drop("points")
    )


ROAD_GEOMETRIES_SQL = f"""{SEGMENT_LENGTHS_SQL},
points AS (SELECT * FROM (SELECT way_id, unnest(refs) AS id FROM last_roads) JOIN positions USING (id))
SELECT way_id, count(id)::INT AS n_points, (coalesce(max(len(refs)), 0) - count(id))::INT AS n_missing,
       coalesce(max(metres), 0) AS length_m,
       min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM last_roads LEFT JOIN lengths USING (way_id) LEFT JOIN points USING (way_id) GROUP BY way_id"""


def road_length_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total and one-way road length for each road class."""
    road_map = Dataset(spark, sf_dir).map
    return geometry.length_by_class(road_map.roads, road_map.positions)


ROAD_LENGTH_BY_CLASS_SQL = f"""{SEGMENT_LENGTHS_SQL}
SELECT coalesce({tag_sql('highway')}, '') AS highway, count(*) AS n_ways, coalesce(sum(metres), 0) AS length_m,
       coalesce(sum(metres) FILTER (oneway), 0) AS oneway_m
FROM last_roads LEFT JOIN lengths USING (way_id) GROUP BY 1"""


def approx_segment_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of segment length for each road class."""
    road_map = Dataset(spark, sf_dir).map
    return geometry.segment_quantiles(road_map.roads, road_map.positions)


def cell_road_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate road length, junctions and dead ends per 0.01-degree grid cell."""
    road_map = Dataset(spark, sf_dir).map
    return geometry.road_density(road_map.links, road_map.positions)


CELL_ROAD_DENSITY_SQL = f"""{SEGMENT_LENGTHS_SQL},
halves AS (
  SELECT a.id, sum({distance_sql('a', 'b')}) / 2 AS metres
  FROM neighbours JOIN positions a ON a.id = src JOIN positions b ON b.id = dst GROUP BY a.id)
SELECT floor(lat * 100)::INT AS cell_row, floor(lon * 100)::INT AS cell_col, count(*) AS n_vertices,
       count(*) FILTER (n_links >= 3) AS n_junctions, count(*) FILTER (n_links = 1) AS n_dead_ends,
       coalesce(sum(metres), 0) AS length_m
FROM linked LEFT JOIN halves USING (id) GROUP BY 1, 2"""


def dead_end_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find dead ends within five metres of another road node, which are likely missing connections."""
    road_map = Dataset(spark, sf_dir).map
    return find_near_misses(road_map.links, road_map.positions)


DEAD_END_GAPS_SQL = f"""{SEGMENT_LENGTHS_SQL}
SELECT a.id, b.id AS near_id, {distance_sql('a', 'b')} AS gap_m
FROM linked a JOIN linked b ON b.lat BETWEEN a.lat - 0.00005 AND a.lat + 0.00005
WHERE a.n_links = 1 AND b.id NOT IN (a.id, a.neighbour) AND gap_m <= 5
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY gap_m, b.id) = 1"""


def snap_places_to_roads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snap each place to its nearest road node within 500 metres to make it routable."""
    return snap_places(Dataset(spark, sf_dir).map)


SNAP_PLACES_TO_ROADS_SQL = f"""{SEGMENT_LENGTHS_SQL},
places AS (
  SELECT id AS place_id, {tag_sql('amenity')} AS amenity, lat, lon FROM nodes
  WHERE amenity IS NOT NULL AND id IN (SELECT id FROM positions)),
snaps AS (
  SELECT place_id, id AS vertex_id, {distance_sql('a', 'b')} AS snap_m
  FROM places a JOIN linked b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005 WHERE snap_m <= 500
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY snap_m, id) = 1)
SELECT place_id, amenity, vertex_id, snap_m FROM places LEFT JOIN snaps USING (place_id)"""


def unjoined_crossings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ground-level segments that cross without a shared node, so routes cannot turn there."""
    road_map = Dataset(spark, sf_dir).map
    return find_crossing_segments(road_map.roads, road_map.positions)


def simplify_roads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simplify each road's polyline with a five-metre tolerance and return the retained points."""
    road_map = Dataset(spark, sf_dir).map
    simplified = simplify_lines(
        geometry.build_road_lines(road_map.roads, road_map.positions)
    )
    kept_refs = F.col("kept")
    return simplified.select(
        "way_id",
        "n_points",
        F.size(kept_refs).alias("n_kept"),
        join_values(kept_refs).alias("kept_refs"),
    )


def road_coverage_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the fraction of each grid cell that lies within 100 metres of a road node."""
    return estimate_coverage(Dataset(spark, sf_dir).map.road_positions)
