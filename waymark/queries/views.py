"""Common table expressions (CTEs) shared by the DuckDB SQL versions of the queries."""


def tag_sql(key: str) -> str:
    """Return SQL for the value of the first tag with the given key."""
    return f"tag_vals[list_position(tag_keys, '{key}')]"


def distance_sql(left: str, right: str) -> str:
    """Return SQL for the haversine distance in metres between two table aliases; null unless all coordinates are finite."""
    haversine = (
        f"least(1, greatest(0, pow(sin(radians({right}.lat - {left}.lat) / 2), 2) + cos(radians({left}.lat))"
        f" * cos(radians({right}.lat)) * pow(sin(radians({right}.lon - {left}.lon) / 2), 2)))"
    )
    is_finite = f"isfinite({left}.lat + {left}.lon + {right}.lat + {right}.lon)"
    return f"CASE WHEN {is_finite} THEN 6371000 * 2 * atan2(sqrt({haversine}), sqrt(1 - {haversine})) END"


def segments_sql(prefix: str, ways_table: str) -> str:
    """Build the ``<prefix>_roads``, ``<prefix>_segments`` and directed ``<prefix>_steps`` CTEs for a ways table."""
    return f"""
{prefix}_roads AS (
  SELECT *, coalesce({tag_sql('oneway')} = 'yes', false) AS oneway
  FROM {ways_table} WHERE list_contains(tag_keys, 'highway')),
{prefix}_segments AS (
  SELECT * EXCLUDE (refs, i), (i - 1)::INT AS seq, refs[i] AS src, refs[i + 1] AS dst
  FROM (SELECT *, unnest(range(1, len(refs))) AS i FROM {prefix}_roads)
  WHERE refs[i] IS NOT NULL AND refs[i + 1] IS NOT NULL),
{prefix}_steps AS (
  SELECT *, false AS backward FROM {prefix}_segments
  UNION ALL SELECT * REPLACE (dst AS src, src AS dst), true FROM {prefix}_segments WHERE NOT oneway)"""


def adjacency_sql(prefix: str) -> str:
    """Return SQL for ``(id, line)`` adjacency lists from the CTEs that :func:`segments_sql` built with this prefix."""
    return f"""
  SELECT src AS id, concat_ws(' ', src, string_agg(dst, ' ' ORDER BY dst)) AS line
  FROM (SELECT src, dst FROM {prefix}_steps UNION SELECT refs[-1], NULL FROM {prefix}_roads)
  WHERE src IS NOT NULL GROUP BY src"""


def _merge_changes_sql(base_table: str, changes_table: str, key: str) -> str:
    return f"""
  SELECT * FROM (
    SELECT * FROM (SELECT * FROM {base_table} UNION ALL BY NAME SELECT * FROM {changes_table})
    QUALIFY row_number() OVER (
      PARTITION BY {key} ORDER BY coalesce(version, 0) DESC, change_no DESC NULLS FIRST) = 1)
  WHERE op IS DISTINCT FROM 'delete'"""


_COMMON_COLUMNS_SQL = "[t._k FOR t IN tag] AS tag_keys, [t._v FOR t IN tag] AS tag_vals, _version AS version"
_NODE_COLUMNS_SQL = f"_id AS id, _lat AS lat, _lon AS lon, _timestamp AS edited_at, {_COMMON_COLUMNS_SQL}"
_WAY_COLUMNS_SQL = f"_id AS way_id, [n._ref FOR n IN nd] AS refs, {_COMMON_COLUMNS_SQL}"

MAP_VIEWS_SQL = f"""
WITH RECURSIVE
node_rows AS (SELECT read_no, _uid AS uid, {_NODE_COLUMNS_SQL} FROM map_nodes),
way_rows AS (SELECT read_no, {_WAY_COLUMNS_SQL} FROM map_ways),
node_edits AS (SELECT change_no, op, {_NODE_COLUMNS_SQL} FROM node_changes),
way_edits AS (SELECT change_no, op, {_WAY_COLUMNS_SQL} FROM way_changes),
nodes AS (SELECT * FROM node_rows QUALIFY read_no = max(read_no) OVER (PARTITION BY id)),
ways AS (SELECT * FROM way_rows QUALIFY read_no = max(read_no) OVER (PARTITION BY way_id)),
merged_nodes AS ({_merge_changes_sql('nodes', 'node_edits', 'id')}),
merged_ways AS ({_merge_changes_sql('ways', 'way_edits', 'way_id')}),
node_versions AS (
  SELECT id, coalesce(version, 0) AS version, lat, lon, false AS deleted, edited_at FROM nodes
  UNION ALL
  SELECT id, e.version, e.lat, e.lon, op = 'delete', e.edited_at FROM node_edits e LEFT JOIN nodes n USING (id)
  WHERE n.read_no IS NULL OR e.version > coalesce(n.version, 0)
  QUALIFY row_number() OVER (PARTITION BY id, e.version ORDER BY change_no DESC) = 1),
positions AS (SELECT id, lat, lon FROM nodes WHERE abs(lat) <= 90 AND abs(lon) <= 180),
{segments_sql('all', 'way_rows')},
{segments_sql('last', 'ways')},
{segments_sql('merged', 'merged_ways')},
road_refs AS (SELECT DISTINCT id FROM (SELECT unnest(refs) AS id FROM all_roads) WHERE id IS NOT NULL),
edges AS (
  SELECT DISTINCT src, dst FROM all_steps WHERE src IN (SELECT id FROM nodes) AND dst IN (SELECT id FROM nodes)),
neighbours AS (SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
request_lines AS (
  SELECT request_no, line, sent_at, valid, if(valid, a, NULL) AS src, if(valid, b, NULL) AS dst
  FROM (
    SELECT *, try_cast(split_part(line, ' ', 1) AS BIGINT) AS a, try_cast(split_part(line, ' ', 2) AS BIGINT) AS b,
           a IS NOT NULL AND b IS NOT NULL AND regexp_full_match(line, '[+-]?[0-9]+ [+-]?[0-9]+ *') AS valid
    FROM (SELECT DISTINCT * FROM route_requests))),
requests AS (SELECT request_no, sent_at, src, dst FROM request_lines WHERE valid),
walks(src, dst, hops, path, n_paths) AS (
  SELECT DISTINCT src, src, 0, [src], 1::BIGINT FROM requests WHERE src IN (SELECT id FROM nodes)
  UNION ALL
  SELECT w.src, e.dst, hops + 1, min(list_append(path, e.dst)), sum(n_paths)::BIGINT
  FROM walks w JOIN edges e ON e.src = w.dst WHERE hops < 10 GROUP BY w.src, e.dst, hops),
routes AS (
  SELECT request_no, src, dst, hops, path, array_to_string(path, ' -> ') AS route, n_paths,
         CASE WHEN src NOT IN (SELECT id FROM nodes) OR dst NOT IN (SELECT id FROM nodes) THEN 'unknown_node'
              WHEN hops IS NULL THEN 'no_path' ELSE 'found' END AS status
  FROM requests LEFT JOIN walks USING (src, dst)
  QUALIFY row_number() OVER (PARTITION BY request_no ORDER BY hops) = 1),
route_steps AS (
  SELECT request_no, src, i AS seq, path[i] AS from_id, path[i + 1] AS to_id
  FROM (SELECT *, unnest(range(1, hops + 1)) AS i FROM routes))
"""
