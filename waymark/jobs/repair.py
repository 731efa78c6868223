"""Build a repaired routing graph from data quality findings and log each repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators.graph import (
    Graph,
    drop_incident_edges,
    symmetrize_links,
    deduplicate_edges,
    find_missing_refs,
)
from waymark.operators.quality import find_suspected_oneway_roads, find_colocated_nodes
from waymark.operators.roadmap import RoadMap
from waymark.operators.ways import build_road_edges
from waymark.plans.layout import union_all
from waymark.plans.workspace import materialize
from waymark.sources.store import get_published_path
from waymark.spatial.nearest import find_near_misses


def repair_map(road_map: RoadMap, path: str) -> Graph:
    """Build a repaired graph from each way's last row and save it with its log (see :func:`read_repair_log`).

    Suspected one-way roads become one-way, dead ends are connected to a road node they narrowly miss, and colocated
    nodes are merged into the one with the smallest id. All three checks run on the unrepaired map.
    """
    roads = materialize(road_map.roads)
    positions = materialize(road_map.positions)
    suspected_oneways = materialize(
        find_suspected_oneway_roads(roads).select("way_id", "reason")
    )
    gaps = materialize(
        find_near_misses(road_map.links, positions).selectExpr(
            "id AS src", "near_id AS dst"
        )
    )
    colocated_nodes = find_colocated_nodes(
        materialize(positions.join(road_map.road_refs, "id", "left_semi"))
    )
    merges = materialize(
        colocated_nodes.filter("id != keep_id").select("id", "keep_id")
    )

    oriented_roads = roads.join(suspected_oneways, "way_id", "left").selectExpr(
        "if(reason = 'reversed', reverse(refs), refs) AS refs",
        "oneway OR reason IS NOT NULL AS oneway",
    )
    road_edges = drop_incident_edges(
        build_road_edges(oriented_roads).select("src", "dst"),
        find_missing_refs(roads, road_map.nodes),
    )
    edges = road_edges.union(symmetrize_links(gaps)).withColumn(
        "loop", F.expr("src = dst")
    )
    for end in ("src", "dst"):
        edges = (
            edges.join(merges.toDF(end, "keep"), end, "left")
            .withColumn(end, F.coalesce("keep", end))
            .drop("keep")
        )

    repair_log = union_all(
        [
            suspected_oneways.selectExpr("'one_way' AS kind", "*"),
            gaps.selectExpr("'gap' AS kind", "src AS node_id", "dst AS other_id"),
            merges.selectExpr(
                "'merge' AS kind", "id AS node_id", "keep_id AS other_id"
            ),
        ]
    )
    vertices = road_map.vertices.join(merges, "id", "left_anti")
    return Graph(vertices, deduplicate_edges(edges.filter("loop OR src != dst"))).save(
        path, repairs=repair_log
    )


def read_repair_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the repair log as ``(kind, way_id, reason, node_id, other_id)``.

    A ``one_way`` row references a way; a ``gap`` or ``merge`` row references two nodes.
    """
    return spark.read.parquet(f"{get_published_path(spark, path)}/repairs")


def diff_edges(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two deduplicated edge tables as ``(src, dst, effect)``: ``kept``, ``added`` or ``removed``."""
    combined = before.selectExpr("src", "dst", "'removed' AS effect").union(
        after.selectExpr("src", "dst", "'added'")
    )
    return combined.groupBy("src", "dst").agg(
        F.expr("if(count(*) = 2, 'kept', max(effect)) AS effect")
    )
