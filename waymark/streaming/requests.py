"""Streaming jobs over raw ``(request_no, line, sent_at)`` request records."""

import json
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from waymark.functions.times import to_micros, time_bucket_index, time_bucket_start
from waymark.operators.graph import Graph, explode_endpoints
from waymark.operators.requests import (
    invalid_route_requests,
    parse_route_requests,
    resolve_endpoints,
    validate_requests,
)
from waymark.plans.joins import skew_aware_join
from waymark.plans.layout import get_shuffle_partitions
from waymark.plans.sequences import sessionize
from waymark.plans.workspace import materialize, materialize_with_metric
from waymark.routing.fewest_hops import MAX_HOPS
from waymark.routing.surroundings import RangePartitionedGraph
from waymark.sources.files import SharedPath
from waymark.sources.store import Table
from waymark.streaming.feeds import build_foreach_batch_writer

_HOURLY_COUNT_COLUMNS = ("n_lines", "n_invalid", "n_unknown")


def answers_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, f"{path}/answers")


def invalid_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, f"{path}/invalid")


def hourly_counts_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, f"{path}/hours", ["hour_start"])


def bursts_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, f"{path}/bursts", ["src", "first_at"])


def answer_requests(
    raw_requests: DataFrame, graph: Graph, path: str, max_hops: int = MAX_HOPS
) -> DataStreamWriter:
    """Write answers for deduplicated requests to :func:`answers_table` and malformed lines to :func:`invalid_table`.

    The first run stores the graph range-partitioned by id, so a small micro-batch reads and searches only the subgraph
    around its requests. Restarts reuse the stored graph.
    """
    spark = raw_requests.sparkSession
    partitioned_graph = RangePartitionedGraph(graph, f"{path}/graph")
    answers = answers_table(spark, path)
    invalid = invalid_table(spark, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = materialize(parse_route_requests(batch_df))
        answers.append(
            partitioned_graph.router(requests, max_hops).answer(requests), batch_id
        )
        invalid.append(invalid_route_requests(batch_df), batch_id)

    return build_foreach_batch_writer(
        _deduplicate_requests(raw_requests), path, process_batch, answers, invalid
    )


def count_hourly_requests(
    raw_requests: DataFrame, vertices: DataFrame, path: str
) -> DataStreamWriter:
    """Maintain total, malformed and unknown-endpoint request counts per UTC hour in :func:`hourly_counts_table`.

    The first run stores the vertices range-partitioned by id, so a micro-batch reads only the ranges it references.
    """
    hourly_counts = hourly_counts_table(raw_requests.sparkSession, path)
    known_vertices = Table(vertices.sparkSession, f"{path}/vertices", ["id"])
    if not known_vertices.exists():
        known_vertices.replace(vertices.select("id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if hourly_counts.last_batch() >= batch_id:
            return
        validated = validate_requests(batch_df)
        resolved = resolve_endpoints(
            validated, known_vertices.matching(explode_endpoints(validated), "id")
        )
        batch_counts = resolved.groupBy(
            time_bucket_start("sent_at", timedelta(hours=1)).alias("hour_start")
        ).agg(
            F.count("*").alias("n_lines"),
            F.count_if(~F.col("valid")).alias("n_invalid"),
            F.count_if(
                F.col("valid") & ~(F.col("src_known") & F.col("dst_known"))
            ).alias("n_unknown"),
        )
        # With one row per hour the table stays small regardless of traffic, so it is overwritten in full.
        counts = (
            hourly_counts.read().unionByName(batch_counts)
            if hourly_counts.exists()
            else batch_counts
        )
        hourly_counts.replace(
            counts.groupBy("hour_start").agg(
                *[F.sum(name).alias(name) for name in _HOURLY_COUNT_COLUMNS]
            ),
            batch_id,
        )

    return build_foreach_batch_writer(
        _deduplicate_requests(raw_requests.dropna(subset="sent_at")),
        path,
        process_batch,
        hourly_counts,
    )


def track_bursts(
    raw_requests: DataFrame, path: str, gap: timedelta = timedelta(minutes=10)
) -> DataStreamWriter:
    """Sessionize requests by origin into :func:`bursts_table`; inactivity longer than ``gap`` ends a burst.

    A late request can merge two bursts, so each micro-batch recomputes the affected time range for each origin.
    """
    spark = raw_requests.sparkSession
    request_log = Table(spark, f"{path}/requests")
    bursts = bursts_table(spark, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if bursts.last_batch() >= batch_id:
            return
        request_log.append(
            batch_df.withColumn("sent_second", F.unix_seconds("sent_at")), batch_id
        )
        if bursts.exists():
            bursts.merge(
                *_recompute_bursts(
                    bursts.matching(batch_df, "src"), request_log.read(), batch_df, gap
                ),
                batch_id,
            )
        else:
            bursts.replace(_aggregate_bursts(batch_df, gap), batch_id)

    requests = parse_route_requests(raw_requests.dropna(subset="sent_at"))
    return build_foreach_batch_writer(
        _deduplicate_requests(requests).drop("request_no"),
        path,
        process_batch,
        request_log,
        bursts,
    )


def _recompute_bursts(
    bursts: DataFrame, request_log: DataFrame, new_requests: DataFrame, gap: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return the bursts to upsert and to delete. ``request_log`` must already include ``new_requests``."""

    def get_time_ranges(intervals: DataFrame) -> DataFrame:
        return intervals.groupBy("src").agg(
            F.min("first_at").alias("since"), F.max("last_at").alias("until")
        )

    new_intervals = new_requests.selectExpr(
        "src", "sent_at AS first_at", "sent_at AS last_at"
    )
    is_within_gap = (F.col("last_at") >= F.col("since") - gap) & (
        F.col("first_at") <= F.col("until") + gap
    )
    affected_bursts = materialize(
        skew_aware_join(bursts, get_time_ranges(new_intervals), "src")
        .filter(is_within_gap)
        .select(new_intervals.columns)
    )
    affected_ranges, min_sent_second = materialize_with_metric(
        get_time_ranges(new_intervals.union(affected_bursts)),
        F.unix_seconds(F.min("since")),
    )
    # Filter on the integer column so the scan can use its min/max statistics to skip older log data.
    recent_requests = request_log.filter(F.col("sent_second") >= F.lit(min_sent_second))
    recomputed_bursts = materialize(
        _aggregate_bursts(
            recent_requests.join(affected_ranges, "src").filter(
                "sent_at BETWEEN since AND until"
            ),
            gap,
        )
    )
    return recomputed_bursts, affected_bursts.join(
        recomputed_bursts, ["src", "first_at"], "left_anti"
    )


def _aggregate_bursts(requests: DataFrame, gap: timedelta) -> DataFrame:
    return (
        sessionize(requests, "src", "sent_at", gap)
        .groupBy("src", "session")
        .agg(
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
            F.count("*").alias("n_requests"),
            F.count_distinct("dst").alias("n_targets"),
        )
        .drop("session")
    )


def flag_stale_requests(
    raw_requests: DataFrame,
    node_changes: DataFrame,
    path: str,
    max_delay: timedelta = timedelta(hours=24),
    salts: int | None = None,
) -> DataStreamWriter:
    """Join each request to the edits of its endpoints made up to ``max_delay`` later; see :func:`read_stale_matches`.

    The stream-stream join key includes the edit's time bucket, so a request is compared with edits from only two
    buckets. The key is also salted in two dimensions to reduce skew from both frequently requested and frequently
    edited nodes: a request hashes to one of ``salts`` rows and an edit to one column. The two time buckets already
    halve the edits per join key, so there are half as many salt columns as rows. By default the salt count scales
    with the number of shuffle partitions. The layout is stored with the checkpoint and reused on restarts.
    """
    spark = raw_requests.sparkSession
    layout = _get_or_create_join_layout(
        spark, path, salts or max(2, round(get_shuffle_partitions(spark) ** (1 / 3)))
    )

    def explode_time_buckets(timestamp_col: str, offsets: list[int]) -> Column:
        return F.explode(
            F.array(
                *[
                    time_bucket_index(timestamp_col, max_delay) + offset
                    for offset in offsets
                ]
            )
        )

    requests = _deduplicate_requests(
        parse_route_requests(raw_requests.dropna(subset="sent_at"))
    )
    endpoints = requests.withColumn(
        "node_id", F.explode(F.array_distinct(F.array("src", "dst")))
    ).select(
        "request_no",
        "node_id",
        F.expr(
            "CASE WHEN src = dst THEN 'both' WHEN node_id = src THEN 'src' ELSE 'dst' END AS endpoint"
        ),
        F.unix_micros("sent_at").alias("sent"),
        explode_time_buckets("sent_at", layout.request_slots).alias("slot"),
        F.pmod(F.hash("request_no"), F.lit(layout.rows)).alias("row"),
        F.explode(F.lit(list(range(layout.columns)))).alias("column"),
    )
    edits = (
        node_changes.select(
            "change_no", F.col("id").alias("node_id"), "op", "edited_at"
        )
        .dropDuplicates(["change_no"])
        .withColumn("slot", explode_time_buckets("edited_at", layout.edit_slots))
        .withColumn("row", F.explode(F.lit(list(range(layout.rows)))))
        .withColumn("column", F.pmod(F.hash("change_no"), F.lit(layout.columns)))
    )
    delay_micros = F.unix_micros("edited_at") - F.col("sent")
    matches = endpoints.join(edits, ["node_id", "slot", "row", "column"]).filter(
        delay_micros.between(1, to_micros(max_delay))
    )
    writer = matches.select(
        "request_no", "change_no", "node_id", "op", "endpoint"
    ).writeStream.format("parquet")
    return writer.options(
        path=f"{path}/matches", checkpointLocation=f"{path}/checkpoint"
    )


def read_stale_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read the matches written so far by :func:`flag_stale_requests`."""
    schema = "request_no long, change_no long, node_id long, op string, endpoint string"
    return spark.read.schema(schema).parquet(f"{path}/matches")


class _JoinLayout(NamedTuple):
    """Salt counts for the join, and the offsets applied to each request's and edit's own time bucket."""

    rows: int
    columns: int
    request_slots: list[int]
    edit_slots: list[int]


def _get_or_create_join_layout(
    spark: SparkSession, path: str, num_salts: int
) -> _JoinLayout:
    layout_file = SharedPath(spark, f"{path}/salts")
    if not layout_file.is_file():
        layout = _JoinLayout(
            num_salts, max(1, num_salts // 2), request_slots=[0, 1], edit_slots=[0]
        )
        layout_file.publish_bytes(json.dumps(layout._asdict()).encode())
    stored = json.loads(layout_file.read_bytes())
    if isinstance(stored, int):
        # Legacy checkpoints store one salt count for both dimensions and key their state by the request's time bucket.
        return _JoinLayout(stored, stored, request_slots=[0], edit_slots=[-1, 0])
    return _JoinLayout(**stored)


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_no"])
