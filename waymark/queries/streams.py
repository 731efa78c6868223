"""Queries that run the streaming jobs over a replay of the recorded feeds.

Each feed is replayed in three batches, in arrival order. The job restarts from its checkpoint for each
batch, and the query returns the final output table.
"""

from pyspark.sql import DataFrame, SparkSession

from waymark.functions.text import format_route
from waymark.operators.nodes import flatten_nodes
from waymark.operators.ways import flatten_ways
from waymark.plans.workspace import new_scratch_path
from waymark.queries.views import MAP_VIEWS_SQL, distance_sql
from waymark.sources.dataset import Dataset
from waymark.streaming import edits, requests
from waymark.streaming.feeds import run_available_now, replay_feed


def stream_route_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route each request once, as it arrives, against the static map."""
    dataset = Dataset(spark, sf_dir)
    path = new_scratch_path(spark, "answers")
    for stream in replay_feed(dataset, "route_requests"):
        run_available_now(
            spark, requests.answer_requests(stream, dataset.map.graph, path)
        )
    answers = requests.answers_table(spark, path).read()
    return answers.select("request_no", "status", "hops", format_route().alias("route"))


STREAM_ROUTE_ANSWERS_SQL = (
    f"{MAP_VIEWS_SQL} SELECT request_no, status, hops, route FROM routes"
)


def stream_request_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total, malformed and unknown-endpoint request lines per hourly window."""
    dataset = Dataset(spark, sf_dir)
    path = new_scratch_path(spark, "hours")
    for stream in replay_feed(dataset, "route_requests"):
        run_available_now(
            spark, requests.count_hourly_requests(stream, dataset.map.vertices, path)
        )
    return requests.hourly_counts_table(spark, path).read()


STREAM_REQUEST_WINDOWS_SQL = f"""{MAP_VIEWS_SQL}
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS n_lines,
       count(*) FILTER (NOT valid) AS n_invalid,
       count(*) FILTER (valid AND (a.id IS NULL OR b.id IS NULL)) AS n_unknown
FROM request_lines LEFT JOIN nodes a ON a.id = src LEFT JOIN nodes b ON b.id = dst
WHERE sent_at IS NOT NULL GROUP BY 1"""


def stream_request_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionise each origin's requests into bursts, which indicate retries and busy depots."""
    dataset = Dataset(spark, sf_dir)
    path = new_scratch_path(spark, "bursts")
    for stream in replay_feed(dataset, "route_requests"):
        run_available_now(spark, requests.track_bursts(stream, path))
    return requests.bursts_table(spark, path).read()


STREAM_REQUEST_BURSTS_SQL = f"""{MAP_VIEWS_SQL},
paused AS (
  SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY src ORDER BY sent_at) AS pause
  FROM requests WHERE sent_at IS NOT NULL)
SELECT src, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS n_requests,
       count(DISTINCT dst) AS n_targets
FROM (SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY src ORDER BY sent_at) AS run FROM paused)
GROUP BY src, run"""


def stream_road_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the edge table from the way change feed."""
    dataset = Dataset(spark, sf_dir)
    path = new_scratch_path(spark, "edges")
    for stream in replay_feed(dataset, "way_changes"):
        run_available_now(
            spark, edits.maintain_edges(flatten_ways(stream), dataset.ways, path)
        )
    return edits.edges_table(spark, path).read()


STREAM_ROAD_EDGES_SQL = f"""{MAP_VIEWS_SQL}
SELECT src, dst, count(DISTINCT way_id) AS n_ways FROM merged_steps GROUP BY ALL"""


def stream_node_jumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert for each edit that moves a node more than 100 metres."""
    dataset = Dataset(spark, sf_dir)
    path = new_scratch_path(spark, "jumps")
    for stream in replay_feed(dataset, "node_changes"):
        run_available_now(
            spark, edits.monitor_node_jumps(flatten_nodes(stream), dataset.nodes, path)
        )
    return edits.alerts_table(spark, path).read()


STREAM_NODE_JUMPS_SQL = f"""{MAP_VIEWS_SQL},
placed AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY version) AS place FROM node_versions
  WHERE NOT deleted AND abs(lat) <= 90 AND abs(lon) <= 180)
SELECT a.id, b.version AS node_version, a.version AS from_version, {distance_sql('a', 'b')} AS moved_m
FROM placed a JOIN placed b ON a.id = b.id AND b.place = a.place + 1 WHERE moved_m > 100"""


def stream_stale_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag each request whose source or destination node is edited within a day after it was sent."""
    dataset = Dataset(spark, sf_dir)
    path = new_scratch_path(spark, "stale")
    for request_stream, change_stream in zip(
        replay_feed(dataset, "route_requests"), replay_feed(dataset, "node_changes")
    ):
        run_available_now(
            spark,
            requests.flag_stale_requests(
                request_stream, flatten_nodes(change_stream), path
            ),
        )
    return requests.read_stale_matches(spark, path)


STREAM_STALE_REQUESTS_SQL = f"""{MAP_VIEWS_SQL}
SELECT DISTINCT request_no, change_no, id AS node_id, op,
       CASE WHEN src = dst THEN 'both' WHEN id = src THEN 'src' ELSE 'dst' END AS endpoint
FROM (SELECT *, unnest([src, dst]) AS id FROM requests) JOIN node_edits USING (id)
WHERE epoch_us(edited_at) - epoch_us(sent_at) BETWEEN 1 AND 86400000000"""
