"""Profiling and data quality queries for the parsed map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.text import join_values
from waymark.jobs.repair import diff_edges, repair_map
from waymark.operators import quality
from waymark.plans.workspace import materialize, new_scratch_path
from waymark.queries.views import MAP_VIEWS_SQL, tag_sql
from waymark.sources.dataset import Dataset
from waymark.sources.store import Table


def tag_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most common values of each tag key, separately for nodes and ways."""
    dataset = Dataset(spark, sf_dir)
    top_values_df = quality.get_top_tag_values(dataset.nodes, dataset.ways)
    return top_values_df.select(
        "kind", "tag_key", "place", "tag_value", "n_elements", "n_values"
    )


TAG_USAGE_SQL = f"""{MAP_VIEWS_SQL},
tags AS (
  SELECT 'node' AS kind, id, unnest(tag_keys) AS tag_key, unnest(tag_vals) AS tag_value FROM nodes
  UNION SELECT 'way', way_id, unnest(tag_keys), unnest(tag_vals) FROM ways),
counts AS (
  SELECT kind, tag_key, tag_value, count(*) AS n_elements FROM tags
  WHERE tag_key IS NOT NULL AND tag_value IS NOT NULL GROUP BY ALL)
SELECT kind, tag_key,
       (row_number() OVER (PARTITION BY kind, tag_key ORDER BY n_elements DESC, tag_value))::INT AS place,
       tag_value, n_elements, count(*) OVER (PARTITION BY kind, tag_key) AS n_values
FROM counts QUALIFY place <= 5"""


def editor_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each editor's node edits to reveal bulk imports that affect roads."""
    dataset = Dataset(spark, sf_dir)
    return quality.sessionize_edits(dataset.nodes, dataset.map.road_refs)


EDITOR_SESSIONS_SQL = f"""{MAP_VIEWS_SQL},
edits AS (
  SELECT uid, id, edited_at,
         epoch_us(edited_at) - lag(epoch_us(edited_at)) OVER (PARTITION BY uid ORDER BY edited_at) AS pause
  FROM node_rows WHERE uid IS NOT NULL AND edited_at IS NOT NULL)
SELECT uid, min(edited_at) AS started_at, max(edited_at) AS ended_at, count(DISTINCT id) AS n_nodes,
       count(DISTINCT id) FILTER (id IN (SELECT id FROM road_refs)) AS n_road_nodes
FROM (SELECT *, count(*) FILTER (pause > 3600000000) OVER (PARTITION BY uid ORDER BY edited_at) AS run FROM edits)
GROUP BY uid, run"""


def map_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the elements that violate the graph build's assumptions to a table, and return counts per rule."""
    dataset = Dataset(spark, sf_dir)
    violations_table = Table(spark, new_scratch_path(spark, "findings")).replace(
        quality.find_rule_violations(dataset.nodes, dataset.ways)
    )
    return quality.summarize_violations(violations_table.read())


MAP_VALIDATION_SQL = f"""{MAP_VIEWS_SQL},
stops AS (SELECT way_id, unnest(refs) AS id, unnest(refs[2:]) AS next_id FROM way_rows),
findings(rule, id) AS (
  SELECT 'node_repeated', id FROM node_rows GROUP BY id HAVING count(*) > 1
  UNION SELECT 'node_conflict', id FROM node_rows GROUP BY id HAVING count(DISTINCT (lat, lon)) > 1
  UNION SELECT 'node_no_position', id FROM node_rows WHERE (abs(lat) <= 90 AND abs(lon) <= 180) IS NOT TRUE
  UNION SELECT 'way_repeated', way_id FROM way_rows GROUP BY way_id HAVING count(*) > 1
  UNION SELECT 'way_too_short', way_id FROM way_rows WHERE coalesce(len(refs), 0) < 2
  UNION SELECT 'way_null_ref', way_id FROM stops WHERE id IS NULL
  UNION SELECT 'way_missing_node', way_id FROM stops WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM nodes)
  UNION SELECT 'way_self_loop', way_id FROM stops WHERE id = next_id
  UNION SELECT 'way_repeated_key', way_id FROM way_rows WHERE list_unique(tag_keys) < list_count(tag_keys))
SELECT rule, count(id) AS n_ids, min(id) AS min_id
FROM (SELECT unnest({list(quality.RULES)}) AS rule) LEFT JOIN findings USING (rule) GROUP BY rule"""


def dangling_refs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing nodes referenced by roads. They appear in the adjacency file but are never part of a route."""
    road_map = Dataset(spark, sf_dir).map
    return quality.find_missing_nodes(road_map.road_rows, road_map.nodes)


DANGLING_REFS_SQL = f"""{MAP_VIEWS_SQL}
SELECT node_id, count(DISTINCT way_id) AS n_ways, min(way_id) AS min_way_id, bool_or(i > 1 AND i < n) AS cuts_road
FROM (SELECT way_id, unnest(refs) AS node_id, generate_subscripts(refs, 1) AS i, len(refs) AS n FROM all_roads)
WHERE node_id IS NOT NULL AND node_id NOT IN (SELECT id FROM nodes) GROUP BY node_id"""


def oneway_tag_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find roads that the router treats as two-way although their tags suggest they are one-way."""
    return quality.find_suspected_oneway_roads(Dataset(spark, sf_dir).map.roads)


ONEWAY_TAG_AUDIT_SQL = f"""{MAP_VIEWS_SQL}
SELECT way_id,
       CASE WHEN len([t FOR t IN list_zip(tag_keys, tag_vals) IF t[1] = 'oneway' AND t[2] = 'yes']) > 0
              THEN 'later_yes'
            WHEN trim(oneway_value, ' ') = '-1' THEN 'reversed'
            WHEN lower(trim(oneway_value, ' ')) IN ('yes', 'true', '1') THEN 'other_spelling'
            WHEN NOT list_contains(tag_keys, 'oneway') AND {tag_sql('junction')} = 'roundabout' THEN 'roundabout'
       END AS reason,
       oneway_value
FROM (SELECT *, {tag_sql('oneway')} AS oneway_value FROM last_roads) WHERE NOT oneway AND reason IS NOT NULL"""


def overlapping_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find segments shared by multiple roads and flag those with conflicting directions."""
    shared_segments_df = quality.find_shared_segments(Dataset(spark, sf_dir).map.roads)
    return shared_segments_df.select(
        "low_id",
        "high_id",
        "n_ways",
        join_values(F.col("way_ids")).alias("way_ids"),
        "conflict",
    )


OVERLAPPING_SEGMENTS_SQL = f"""{MAP_VIEWS_SQL}
SELECT low_id, high_id, count(*) AS n_ways, string_agg(way_id, ' ' ORDER BY way_id) AS way_ids,
       count(DISTINCT (up, down)) > 1 AS conflict
FROM (SELECT least(src, dst) AS low_id, greatest(src, dst) AS high_id, way_id,
             bool_or(src < dst) AS up, bool_or(src > dst) AS down
      FROM last_steps WHERE src <> dst GROUP BY ALL)
GROUP BY ALL HAVING count(*) > 1"""


def coincident_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find distinct road nodes with identical coordinates, and the canonical node to keep for each location."""
    return quality.find_colocated_nodes(
        materialize(Dataset(spark, sf_dir).map.road_positions)
    )


COINCIDENT_NODES_SQL = f"""{MAP_VIEWS_SQL}
SELECT id, min(id) OVER spot AS keep_id, count(*) OVER spot AS n_nodes FROM positions JOIN road_refs USING (id)
WINDOW spot AS (PARTITION BY lat, lon) QUALIFY n_nodes > 1"""


def map_repair_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a graph with the audit findings repaired, and report which edges were kept, added or removed."""
    road_map = Dataset(spark, sf_dir).map
    return diff_edges(
        road_map.graph.edges,
        repair_map(road_map, new_scratch_path(spark, "repaired")).edges,
    )
