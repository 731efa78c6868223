"""Partition the road map into self-contained XML tiles that the route job can read independently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.geo import grid_cell
from waymark.functions.tags import tag_entries
from waymark.operators.ways import explode_way_refs
from waymark.plans.workspace import materialize
from waymark.sources.osm import (
    read_osm_nodes,
    read_osm_ways,
    with_writable_tags,
    write_osm,
    written_files,
)
from waymark.sources.store import get_published_path, publishing

TILES_PER_DEGREE = 10
TILE = ["tile_row", "tile_col"]


def export_tiles(roads: DataFrame, positions: DataFrame, path: str) -> str:
    """Publish one ``tile_row=<r>/tile_col=<c>`` partition per tile and return the output directory.

    A tile contains every road with a node inside it, unclipped, plus all nodes of those roads that have coordinates.
    Characters that are invalid in XML are replaced with U+FFFD.
    """
    roads = with_writable_tags(roads.select("way_id", "refs", "tag_keys", "tag_vals"))
    road_nodes = explode_way_refs(roads.select("way_id", "refs")).join(positions, "id")
    road_tiles = materialize(_group_by_road(road_nodes)).select(
        "way_id", "nodes", F.inline("tiles")
    )
    ways = roads.join(road_tiles, "way_id").select(
        *TILE,
        F.col("way_id").alias("_id"),
        F.arrays_zip("refs").cast("array<struct<_ref:long>>").alias("nd"),
        tag_entries().cast("array<struct<_k:string,_v:string>>").alias("tag"),
    )
    nodes = road_tiles.select(*TILE, F.inline("nodes")).distinct()
    with publishing(roads.sparkSession, path) as export_dir:
        write_osm(ways, export_dir, "way", TILE)
        write_osm(nodes.toDF(*TILE, "_id", "_lat", "_lon"), export_dir, "node", TILE)
    return export_dir


def describe_tiles(spark: SparkSession, path: str) -> DataFrame:
    """Read an export and count each tile's ways, refs, nodes and out-of-bounds nodes."""
    export_dir = get_published_path(spark, path)
    way_counts = (
        read_osm_ways(spark, written_files(spark, export_dir, "way"))
        .groupBy(*_parse_tile_from_path())
        .agg(
            F.count("*").alias("n_ways"),
            F.sum(F.size(F.array_compact("nd._ref"))).alias("n_refs"),
        )
    )
    node_tiles = read_osm_nodes(spark, written_files(spark, export_dir, "node")).select(
        *_parse_tile_from_path(), *grid_cell("own", TILES_PER_DEGREE, "_lat", "_lon")
    )
    is_outside = (F.col("own_row") != F.col("tile_row")) | (
        F.col("own_col") != F.col("tile_col")
    )
    node_counts = node_tiles.groupBy(*TILE).agg(
        F.count("*").alias("n_nodes"), F.count_if(is_outside).alias("n_outside")
    )
    return way_counts.join(node_counts, TILE)


def _group_by_road(road_nodes: DataFrame) -> DataFrame:
    """Collect each road's ``nodes`` and the ``tiles`` containing them. Both arrays are bounded by its ref count."""
    # The input is partitioned by node, so map-side aggregation would barely reduce the shuffle. Repartition first.
    return (
        road_nodes.repartition("way_id")
        .groupBy("way_id")
        .agg(
            F.collect_list(F.struct("id", "lat", "lon")).alias("nodes"),
            F.collect_set(F.struct(*grid_cell("tile", TILES_PER_DEGREE))).alias(
                "tiles"
            ),
        )
    )


def _parse_tile_from_path() -> list[Column]:
    pattern = r"/tile_row=(-?\d+)/tile_col=(-?\d+)/[^/]+$"
    return [
        F.regexp_extract("source_file", pattern, n).cast("int").alias(name)
        for n, name in enumerate(TILE, 1)
    ]
