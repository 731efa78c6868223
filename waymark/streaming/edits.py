"""Streaming jobs over the way and node change feeds.

Each job maintains an element state table and a result table. A micro-batch is merged into the result table first
and the state table second. If the job fails between the two merges, the replayed batch sees the unchanged state
and skips the table that has already committed it.

Each batch reads only the key ranges that it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from waymark.functions.geo import haversine_m, is_valid_coordinate
from waymark.operators.changes import NODE_POSITIONS, WAYS, live
from waymark.operators.ways import build_road_edges, select_roads
from waymark.plans.joins import semi_join
from waymark.plans.sequences import add_next_value
from waymark.plans.workspace import materialize
from waymark.sources.store import Table
from waymark.streaming.feeds import build_foreach_batch_writer


def edges_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, f"{path}/edges", ["src", "dst"])


def alerts_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, f"{path}/alerts", ["id", "node_version"])


def maintain_edges(
    way_changes: DataFrame, initial_ways: DataFrame, path: str
) -> DataStreamWriter:
    """Maintain ``(src, dst, n_ways)`` in :func:`edges_table`, bootstrapping from ``initial_ways`` on the first run.

    Editing a way decrements the count of each of its previous edges and increments that of each current edge.
    """
    spark = initial_ways.sparkSession
    ways = Table(spark, f"{path}/ways", [WAYS.key])
    edges = edges_table(spark, path)
    if not edges.exists():
        ways.replace(WAYS.initial_state(initial_ways))
        edges.replace(_sum_edge_deltas(_build_edge_deltas(ways.read(), 1)))

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        if ways.last_batch() >= batch_id:
            return
        existing_ways = materialize(ways.matching(changes, WAYS.key))
        updates = materialize(WAYS.effective(existing_ways, changes))
        if edges.last_batch() < batch_id:
            deltas = _build_edge_deltas(
                existing_ways.join(updates, WAYS.key, "left_semi"), -1
            ).union(_build_edge_deltas(updates, 1))
            net_deltas = materialize(_sum_edge_deltas(deltas).filter("n_ways != 0"))
            counts = materialize(
                _sum_edge_deltas(
                    edges.matching(net_deltas, edges.keys).union(net_deltas)
                )
            )
            edges.merge(
                counts.filter("n_ways > 0"), counts.filter("n_ways = 0"), batch_id
            )
        ways.merge(updates, batch=batch_id)

    return build_foreach_batch_writer(way_changes, path, process_batch, ways, edges)


def _build_edge_deltas(ways: DataFrame, delta: int) -> DataFrame:
    way_edges = (
        build_road_edges(select_roads(live(ways)))
        .select("src", "dst", "way_id")
        .distinct()
    )
    return way_edges.select("src", "dst", F.lit(delta).alias("n_ways"))


def _sum_edge_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("src", "dst").agg(F.sum("n_ways").alias("n_ways"))


def monitor_node_jumps(
    node_changes: DataFrame,
    initial_nodes: DataFrame,
    path: str,
    threshold_m: float = 100.0,
) -> DataStreamWriter:
    """Maintain :func:`alerts_table` with each node version that is more than ``threshold_m`` from the previous one.

    A late-arriving version can fall between two existing ones, so alerts are recomputed for every edited node.
    """
    spark = initial_nodes.sparkSession
    versions = Table(spark, f"{path}/versions", ["id", "version"])
    alerts = alerts_table(spark, path)
    if not alerts.exists():
        versions.replace(
            NODE_POSITIONS.initial_state(initial_nodes).fillna(0, "version")
        )
        alerts.replace(detect_jumps(versions.read().filter(F.lit(False)), threshold_m))

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        if versions.last_batch() >= batch_id:
            return
        existing_versions = materialize(versions.matching(changes, "id"))
        edits = existing_versions.filter("change_no IS NOT NULL").unionByName(
            NODE_POSITIONS.edits(changes)
        )
        merged_versions = materialize(
            NODE_POSITIONS.versions(
                existing_versions.filter("change_no IS NULL"), edits
            )
        )
        if alerts.last_batch() < batch_id:
            current_alerts = materialize(detect_jumps(merged_versions, threshold_m))
            stale_alerts = alerts.matching(changes, "id").join(
                current_alerts, alerts.keys, "left_anti"
            )
            alerts.merge(current_alerts, stale_alerts, batch_id)
        versions.merge(
            semi_join(merged_versions, changes, versions.keys), batch=batch_id
        )

    return build_foreach_batch_writer(
        node_changes, path, process_batch, versions, alerts
    )


def detect_jumps(versions: DataFrame, threshold_m: float) -> DataFrame:
    """Return ``(id, node_version, from_version, moved_m)`` for each move longer than ``threshold_m``.

    Deletions and versions without a valid position are skipped.
    """
    valid_versions = (
        live(versions)
        .filter(is_valid_coordinate())
        .select("id", "version", "lat", "lon")
    )
    moves = add_next_value(
        valid_versions, "id", "version", F.struct("version", "lat", "lon"), "next"
    ).select(
        "id",
        F.col("next.version").alias("node_version"),
        F.col("version").alias("from_version"),
        haversine_m(
            F.col("lat"), F.col("lon"), F.col("next.lat"), F.col("next.lon")
        ).alias("moved_m"),
    )
    return moves.filter(F.col("moved_m") > threshold_m)
