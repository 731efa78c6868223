"""Routing queries for the ``route_requests`` table on the parsed map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.text import format_route
from waymark.jobs.routes import resumable_route_job
from waymark.plans.joins import skew_aware_join
from waymark.plans.workspace import new_scratch_path
from waymark.queries.views import MAP_VIEWS_SQL, distance_sql, tag_sql
from waymark.routing import fewest_hops, long_range, reports
from waymark.routing.alternatives import find_k_shortest_routes
from waymark.routing.fewest_hops import PAIR_KEYS, Router
from waymark.routing.shortcuts import ShortcutIndex
from waymark.routing.turns import validate_restrictions, find_restricted_routes
from waymark.sources.dataset import Dataset
from waymark.sources.text import read_text_lines

LOOPLESS_PATHS_SQL = f"""{MAP_VIEWS_SQL},
trails(src, dst, path) AS (
  SELECT src, dst, path FROM walks WHERE hops = 0
  UNION ALL
  SELECT t.src, e.dst, list_append(path, e.dst) FROM trails t JOIN edges e ON e.src = t.dst
  WHERE len(path) <= 10 AND NOT list_contains(path, e.dst)),
loopless AS (
  SELECT request_no, (len(path) - 1)::INT AS hops, path, array_to_string(path, ' -> ') AS route
  FROM requests JOIN trails USING (src, dst)),
tied AS (SELECT * FROM loopless QUALIFY hops = min(hops) OVER (PARTITION BY request_no))
"""


def batch_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each request's status, its fewest-hop route of at most ten edges, and the number of tied routes."""
    dataset = Dataset(spark, sf_dir)
    routes = _add_route_text(
        fewest_hops.batch_routes(dataset.map.graph, dataset.requests)
    )
    return routes.select(
        "request_no", "src", "dst", "status", "hops", "route", "n_paths"
    )


BATCH_ROUTES_SQL = f"{MAP_VIEWS_SQL} SELECT request_no, src, dst, status, hops, route, n_paths FROM routes"


def route_job_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the route job after its first batch, resume it, and return the lines of the final route file."""
    dataset = Dataset(spark, sf_dir)
    output_dir = new_scratch_path(spark, "resumable")
    job_args = (
        dataset.map.graph,
        dataset.requests,
        f"{output_dir}/routes.txt",
        f"{output_dir}/progress",
    )
    resumable_route_job(*job_args, stop_after=1)
    resumable_route_job(*job_args)
    return read_text_lines(spark, f"{output_dir}/routes.txt").toDF("line_no", "line")


ROUTE_JOB_RESUME_SQL = f"""{MAP_VIEWS_SQL}
SELECT row_number() OVER (ORDER BY request_no) - 1 AS line_no, route AS line FROM routes WHERE status = 'found'"""


def all_shortest_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all routes tied for the fewest hops for each request."""
    dataset = Dataset(spark, sf_dir)
    return _add_route_text(
        fewest_hops.find_shortest_paths(dataset.map.graph, dataset.requests)
    ).select("request_no", "hops", "route")


ALL_SHORTEST_PATHS_SQL = (
    f"{LOOPLESS_PATHS_SQL} SELECT request_no, hops, route FROM tied"
)


def tied_routes_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each request's tied routes into one string, matching the legacy route file format."""
    dataset = Dataset(spark, sf_dir)
    route_lines = fewest_hops.build_tied_route_lines(
        dataset.map.graph, dataset.requests
    )
    return route_lines.select(
        "request_no", "n_paths", F.col("value").alias("routes_text")
    )


TIED_ROUTES_TEXT_SQL = f"""{LOOPLESS_PATHS_SQL}
SELECT request_no, count(*) AS n_paths, string_agg(route, '' ORDER BY route) AS routes_text FROM tied GROUP BY ALL"""


def alternative_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's three shortest loopless routes of at most ten edges."""
    dataset = Dataset(spark, sf_dir)
    ranked_routes = find_k_shortest_routes(dataset.map.graph, dataset.requests)
    return _add_route_text(ranked_routes).select(
        "request_no", "choice", "hops", "route"
    )


ALTERNATIVE_ROUTES_SQL = f"""{LOOPLESS_PATHS_SQL}
SELECT request_no, (row_number() OVER (PARTITION BY request_no ORDER BY hops, path))::INT AS choice, hops, route
FROM loopless QUALIFY choice <= 3"""


def route_detours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each found route's length in metres with the direct distance between its endpoints."""
    dataset = Dataset(spark, sf_dir)
    route_metrics = skew_aware_join(
        dataset.requests,
        reports.measure_routes(_find_best_paths(dataset), dataset.map.positions),
        PAIR_KEYS,
    )
    return route_metrics.select("request_no", "hops", "length_m", "direct_m", "detour")


ROUTE_DETOURS_SQL = f"""{MAP_VIEWS_SQL},
strides AS (
  SELECT request_no, {distance_sql('a', 'b')} AS metres
  FROM route_steps LEFT JOIN positions a ON a.id = from_id LEFT JOIN positions b ON b.id = to_id),
totals AS (SELECT request_no, if(count(metres) = count(*), sum(metres), NULL) AS metres FROM strides GROUP BY 1),
direct AS (
  SELECT request_no, hops, {distance_sql('a', 'b')} AS direct_m
  FROM routes LEFT JOIN positions a ON a.id = src LEFT JOIN positions b ON b.id = dst WHERE status = 'found')
SELECT request_no, hops, if(hops = 0, direct_m, metres) AS length_m, direct_m,
       length_m / nullif(direct_m, 0) AS detour
FROM direct LEFT JOIN totals USING (request_no)"""


def route_directions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each route into legs, one for each street it follows."""
    dataset = Dataset(spark, sf_dir)
    legs = skew_aware_join(
        dataset.requests,
        reports.build_route_legs(_find_best_paths(dataset), dataset.map.road_rows),
        PAIR_KEYS,
    )
    return legs.select("request_no", "leg", "street", "from_id", "to_id", "hops")


ROUTE_DIRECTIONS_SQL = f"""{MAP_VIEWS_SQL},
streets AS (
  SELECT src AS from_id, dst AS to_id, first({tag_sql('name')} ORDER BY read_no) AS street
  FROM all_steps GROUP BY src, dst),
turns AS (
  SELECT *, seq > 1 AND street IS DISTINCT FROM lag(street) OVER (PARTITION BY request_no ORDER BY seq) AS turn
  FROM route_steps JOIN streets USING (from_id, to_id))
SELECT request_no, leg, street, arg_min(from_id, seq) AS from_id, arg_max(to_id, seq) AS to_id, count(*)::INT AS hops
FROM (SELECT *, (sum(turn::INT) OVER (PARTITION BY request_no ORDER BY seq))::INT AS leg FROM turns)
GROUP BY request_no, leg, street"""


def edge_route_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the requests and distinct origins routed over each edge."""
    dataset = Dataset(spark, sf_dir)
    return reports.compute_edge_loads(_find_best_paths(dataset), dataset.requests)


EDGE_ROUTE_LOAD_SQL = f"""{MAP_VIEWS_SQL}
SELECT from_id, to_id, count(*) AS n_requests, count(DISTINCT src) AS n_origins FROM route_steps GROUP BY ALL"""


def closure_reroutes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requests that are rerouted or become unroutable when closed roads are excluded."""
    dataset = Dataset(spark, sf_dir)
    rerouted = reports.find_rerouted_requests(
        Router(dataset.map.graph),
        dataset.map.road_rows,
        reports.is_closed(),
        dataset.requests,
    )
    old_route, new_route = (
        format_route(f"{prefix}_path").alias(f"{prefix}_route")
        for prefix in ("old", "new")
    )
    return rerouted.select("request_no", "old_hops", old_route, "new_hops", new_route)


def turn_restricted_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's fewest-hop route of at most ten edges that obeys the map's turn restrictions."""
    dataset = Dataset(spark, sf_dir)
    return _format_route_results(
        find_restricted_routes(
            dataset.map.graph, dataset.requests, dataset.relations, dataset.ways
        ),
        "hops",
    )


def turn_restriction_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the invalid turn restrictions that the router ignores, with the reason for each."""
    dataset = Dataset(spark, sf_dir)
    return (
        validate_restrictions(dataset.relations, dataset.ways)
        .select("relation_id", "problem")
        .dropna()
        .distinct()
    )


TURN_RESTRICTION_AUDIT_SQL = f"""{MAP_VIEWS_SQL},
stated AS (
  SELECT _id AS relation_id, [t._k FOR t IN tag] AS tag_keys, [t._v FOR t IN tag] AS tag_vals, len(members) AS n,
         [m._ref FOR m IN members IF m._type = 'way' AND m._role = 'from'][1] AS from_way,
         [m._ref FOR m IN members IF m._type = 'node' AND m._role = 'via'][1] AS via,
         [m._ref FOR m IN members IF m._type = 'way' AND m._role = 'to'][1] AS to_way
  FROM map_relations),
stops AS (SELECT way_id, unnest(refs) AS id FROM way_rows),
judged AS (
  SELECT relation_id,
         CASE WHEN regexp_matches({tag_sql('restriction')}, '^(no|only)_') IS NOT TRUE THEN 'unknown_rule'
              WHEN n <> 3 OR from_way IS NULL OR via IS NULL OR to_way IS NULL THEN 'wrong_members'
              WHEN NOT EXISTS (FROM stops WHERE way_id = from_way AND id = via) THEN 'via_not_on_from'
              WHEN NOT EXISTS (FROM stops WHERE way_id = to_way AND id = via) THEN 'via_not_on_to' END AS problem
  FROM stated WHERE list_contains(tag_keys, 'restriction'))
SELECT DISTINCT * FROM judged WHERE problem IS NOT NULL"""


def routes_unlimited(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's fewest-hop route, with no hop limit."""
    dataset = Dataset(spark, sf_dir)
    return _format_route_results(
        long_range.find_fewest_hop_routes(dataset.map, dataset.requests), "hops"
    )


def unanswered_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid requests missing from the route file, with the reason for each."""
    dataset = Dataset(spark, sf_dir)
    return long_range.diagnose_unrouted_requests(
        dataset.map, dataset.requests.drop("sent_at")
    )


def shortest_distance_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's shortest route by distance in metres."""
    dataset = Dataset(spark, sf_dir)
    return _format_route_results(
        long_range.find_shortest_routes(dataset.map, dataset.requests), "length_m"
    )


def fastest_car_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's fastest route by car, using the typical speed of each road class."""
    dataset = Dataset(spark, sf_dir)
    return _format_route_results(
        long_range.find_fastest_routes(
            dataset.map, dataset.requests, dataset.table("road_speeds")
        ),
        "travel_s",
    )


def routing_shortcut_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store the shortcut index; return each shortcut with its level (null in the core) and path."""
    road_map = Dataset(spark, sf_dir).map
    index = ShortcutIndex.build(
        road_map.graph.edges, new_scratch_path(spark, "shortcuts"), road_map.positions
    )
    return _add_route_text(index.edges.filter("hops > 1")).select(
        "src", "dst", "hops", "level", "route"
    )


def indexed_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a fewest-hop route and its step count for each request, using the shortcut index with no hop limit."""
    dataset = Dataset(spark, sf_dir)
    index = ShortcutIndex.build(
        dataset.map.graph.edges,
        new_scratch_path(spark, "shortcuts"),
        dataset.map.positions,
    )
    routes = index.routes(dataset.map.vertices, dataset.requests, dataset.map.positions)
    return _add_route_text(routes).select(
        "request_no", "status", "hops", "steps", "route"
    )


def _find_best_paths(dataset: Dataset) -> DataFrame:
    return Router(dataset.map.graph).best_paths(dataset.requests)


def _add_route_text(paths: DataFrame) -> DataFrame:
    return paths.withColumn("route", format_route())


def _format_route_results(routes: DataFrame, cost: str) -> DataFrame:
    return _add_route_text(routes).select("request_no", "status", cost, "route")
