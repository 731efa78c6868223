"""Queries that apply the change feeds to the parsed map."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.tags import has_tag
from waymark.functions.text import join_values, format_route
from waymark.jobs.upkeep import (
    merge_changes,
    refresh_adjacency,
    store_adjacency,
    store_elements,
)
from waymark.operators.changes import (
    NODES,
    NODE_IDS,
    NODE_POSITIONS,
    WAYS,
    history,
    live,
    state_at,
)
from waymark.operators.graph import build_road_graph
from waymark.operators.ways import ROAD_KEY
from waymark.plans.layout import pinned
from waymark.plans.workspace import materialize, new_scratch_path
from waymark.queries.views import MAP_VIEWS_SQL, adjacency_sql
from waymark.routing.reports import find_changed_routes
from waymark.sources.dataset import Dataset
from waymark.sources.store import Table


def merge_node_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the nodes to a table, merge their change feed into it, and return the merged rows."""
    dataset = Dataset(spark, sf_dir)
    nodes_table = store_elements(NODES, dataset.nodes, new_scratch_path(spark, "nodes"))
    merged_df = merge_changes(NODES, nodes_table, dataset.node_changes)
    return merged_df.select(
        "id", "lat", "lon", F.col("version").alias("node_version"), "change_no"
    )


MERGE_NODE_CHANGES_SQL = f"{MAP_VIEWS_SQL} SELECT id, lat, lon, version AS node_version, change_no FROM merged_nodes"


def merge_way_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ways to a table, merge their change feed into it, and return the merged rows."""
    dataset = Dataset(spark, sf_dir)
    ways_table = store_elements(WAYS, dataset.ways, new_scratch_path(spark, "ways"))
    return merge_changes(WAYS, ways_table, dataset.way_changes).select(
        "way_id",
        F.col("version").alias("way_version"),
        F.coalesce(join_values(F.col("refs")), F.lit("")).alias("refs"),
        has_tag(ROAD_KEY).alias("is_road"),
        "change_no",
    )


MERGE_WAY_CHANGES_SQL = f"""{MAP_VIEWS_SQL}
SELECT way_id, version AS way_version,
       coalesce(array_to_string([coalesce(r::VARCHAR, 'null') FOR r IN refs], ' '), '') AS refs,
       coalesce(list_contains(tag_keys, 'highway'), false) AS is_road, change_no
FROM merged_ways"""


def adjacency_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the adjacency list, refresh it from the way changes, and return the added, removed and changed lines."""
    dataset = Dataset(spark, sf_dir)
    ways_table = store_elements(WAYS, dataset.ways, new_scratch_path(spark, "ways"))
    return refresh_adjacency(
        ways_table,
        store_adjacency(ways_table, new_scratch_path(spark, "adjacency")),
        dataset.way_changes,
    )


ADJACENCY_REFRESH_SQL = f"""{MAP_VIEWS_SQL}
SELECT id, CASE WHEN a.line IS NULL THEN 'added' WHEN b.line IS NULL THEN 'removed' ELSE 'changed' END AS effect,
       a.line AS old_line, b.line AS new_line
FROM ({adjacency_sql('last')}) a FULL JOIN ({adjacency_sql('merged')}) b USING (id)
WHERE a.line IS DISTINCT FROM b.line"""


def routes_after_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requests whose results are invalidated by the change feeds, with the old and new status and route."""
    dataset = Dataset(spark, sf_dir)
    old_states, new_states = [], []
    with ExitStack() as cache_stack:
        for kind, base_df, changes_df in (
            (NODE_IDS, dataset.nodes, dataset.node_changes),
            (WAYS, dataset.ways, dataset.way_changes),
        ):
            old_states.append(
                cache_stack.enter_context(pinned(kind.initial_state(base_df), kind.key))
            )
            new_states.append(
                live(
                    kind.apply(
                        old_states[-1],
                        materialize(kind.effective(old_states[-1], changes_df)),
                    )
                )
            )
        changed_routes_df = find_changed_routes(
            build_road_graph(*old_states),
            build_road_graph(*new_states),
            dataset.requests,
        )
    route_cols = [
        format_route(f"{prefix}_path").alias(f"{prefix}_route")
        for prefix in ("old", "new")
    ]
    return changed_routes_df.select(
        "request_no", "old_status", "new_status", *route_cols
    )


def node_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a history table (SCD Type 2) of every node version and its validity interval."""
    dataset = Dataset(spark, sf_dir)
    history_df = history(
        NODE_POSITIONS, dataset.nodes, dataset.node_changes
    ).withColumnRenamed("version", "node_version")
    history_table = Table(spark, new_scratch_path(spark, "history")).replace(history_df)
    return history_table.read().select(
        "id", "node_version", "lat", "lon", "deleted", "valid_from", "valid_to"
    )


NODE_HISTORY_SQL = f"""{MAP_VIEWS_SQL}
SELECT id, version AS node_version, lat, lon, deleted, edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY id ORDER BY version) AS valid_to
FROM node_versions"""


def nodes_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct a snapshot from the node history as of the midpoint of the change feed's time range."""
    dataset = Dataset(spark, sf_dir)
    midpoint_expr = (
        "shiftright(unix_micros(min(edited_at)) + unix_micros(max(edited_at)), 1)"
    )
    as_of_timestamp = F.timestamp_micros(
        F.lit(dataset.node_changes.selectExpr(midpoint_expr).first()[0]).cast("long")
    )
    snapshot_df = state_at(
        NODE_POSITIONS,
        history(NODE_POSITIONS, dataset.nodes, dataset.node_changes),
        as_of_timestamp,
    )
    return snapshot_df.select(
        "id", F.col("version").alias("node_version"), "lat", "lon"
    )


NODES_AS_OF_SQL = f"""{MAP_VIEWS_SQL}
SELECT id, version AS node_version, lat, lon FROM node_versions
WHERE (epoch_us(edited_at) > (SELECT (epoch_us(min(edited_at)) + epoch_us(max(edited_at))) >> 1 FROM node_edits))
      IS NOT TRUE
QUALIFY version = max(version) OVER (PARTITION BY id) AND NOT deleted"""
