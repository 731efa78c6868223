"""Tests for streaming jobs with out-of-order rows, duplicate delivery, and a crash after each write."""

from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, create_df, collect_rows
from waymark.functions.text import format_route
from waymark.operators.nodes import flatten_nodes
from waymark.operators.ways import flatten_ways
from waymark.queries import streams
from waymark.sources.dataset import SCHEMAS, Dataset
from waymark.sources.store import Table
from waymark.streaming import edits, requests
from waymark.streaming.feeds import run_available_now, read_feed, start

MICROS_PER_DAY = 86_400_000_000


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="module")
def expected(odd_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{odd_dir}/{table}.parquet").create_view(table)
        yield lambda sql: collect_rows(connection.sql(sql).to_arrow_table())


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, data, tmp_path, monkeypatch):
    """Run a job on a feed's newer half, then the full feed. The second batch crashes once after each table's commit."""

    def run(feed, build_job):
        df = data.table(feed)
        input_dir = str(tmp_path / feed)
        original_commit = Table._commit
        crashed_paths = set()

        def commit_then_crash(table, state):
            original_commit(table, state)
            if table.path not in crashed_paths:
                crashed_paths.add(table.path)
                raise RuntimeError("made-up crash")
            return table

        df.filter(f"{df.columns[0]} > 70").write.parquet(input_dir)
        run_available_now(spark, build_job(read_feed(spark, input_dir, feed)))
        df.write.mode("append").parquet(input_dir)
        monkeypatch.setattr(Table, "_commit", commit_then_crash)
        while True:
            try:
                run_available_now(spark, build_job(read_feed(spark, input_dir, feed)))
                break
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
        assert crashed_paths

    return run


def test_requests_are_answered_exactly_once(spark, data, deliver, expected, out):
    deliver(
        "route_requests",
        lambda stream: requests.answer_requests(stream, data.map.graph, out),
    )

    answers = requests.answers_table(spark, out).read()
    formatted = answers.select("request_no", "status", "hops", format_route())
    assert_rows_equal(formatted, expected(streams.STREAM_ROUTE_ANSWERS_SQL))
    assert (
        requests.invalid_table(spark, out).read().count()
        == data.request_lines.count() - answers.count()
    )


def test_late_rows_update_hourly_counts(spark, data, deliver, expected, out):
    deliver(
        "route_requests",
        lambda stream: requests.count_hourly_requests(stream, data.map.vertices, out),
    )
    assert_rows_equal(
        requests.hourly_counts_table(spark, out).read(),
        expected(streams.STREAM_REQUEST_WINDOWS_SQL),
    )


def test_late_rows_regroup_bursts(spark, deliver, expected, out):
    deliver("route_requests", lambda stream: requests.track_bursts(stream, out))
    assert_rows_equal(
        requests.bursts_table(spark, out).read(),
        expected(streams.STREAM_REQUEST_BURSTS_SQL),
    )


def test_late_changes_do_not_restore_deleted_ways(spark, data, deliver, expected, out):
    deliver(
        "way_changes",
        lambda stream: edits.maintain_edges(flatten_ways(stream), data.ways, out),
    )
    assert_rows_equal(
        edits.edges_table(spark, out).read(), expected(streams.STREAM_ROAD_EDGES_SQL)
    )


def test_late_versions_add_and_retract_alerts(spark, data, deliver, expected, out):
    deliver(
        "node_changes",
        lambda stream: edits.monitor_node_jumps(flatten_nodes(stream), data.nodes, out),
    )
    assert_rows_equal(
        edits.alerts_table(spark, out).read(), expected(streams.STREAM_NODE_JUMPS_SQL)
    )


def test_late_request_merges_two_bursts(spark, tmp_path, out):
    def run_batch(*minutes):
        lines = create_df(
            spark, [(m, f"1 {m % 20}") for m in minutes], "request_no long, line string"
        )
        timestamped = lines.selectExpr(
            "*", "timestamp_seconds(60 * request_no) AS sent_at"
        )
        timestamped.write.mode("append").parquet(str(tmp_path / "in"))
        run_available_now(
            spark,
            requests.track_bursts(
                read_feed(spark, tmp_path / "in", "route_requests"), out
            ),
        )
        bursts = requests.bursts_table(spark, out).read()
        return bursts.selectExpr(
            "unix_seconds(first_at) div 60", "n_requests", "n_targets"
        )

    assert_rows_equal(
        run_batch(-5, 0, 20, 30, 41), [(-5, 2, 2), (20, 2, 2), (41, 1, 1)]
    )
    assert_rows_equal(run_batch(10), [(-5, 5, 3), (41, 1, 1)])


def test_stale_request_join_recovers_from_crash_with_original_salt_count(
    spark, data, expected, tmp_path, out
):
    def run(salts, crash=False):
        lines, changes = (
            read_feed(spark, tmp_path / feed, feed)
            for feed in ("route_requests", "node_changes")
        )
        changes = (
            changes.filter("assert_true(change_no > 20, 'made-up crash') IS NULL")
            if crash
            else changes
        )
        run_available_now(
            spark,
            requests.flag_stale_requests(
                lines, flatten_nodes(changes), out, salts=salts
            ),
        )

    def append_to_feeds(since):
        for feed in ("route_requests", "node_changes"):
            df = data.table(feed)
            df.filter(f"{df.columns[0]} >= {since}").write.mode("append").parquet(
                str(tmp_path / feed)
            )

    append_to_feeds(since=70)
    run(salts=3)
    append_to_feeds(since=-1)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run(salts=2, crash=True)
    run(salts=2)
    assert_rows_equal(
        requests.read_stale_matches(spark, out),
        expected(streams.STREAM_STALE_REQUESTS_SQL),
    )


@pytest.fixture
def send_stale(spark, tmp_path, out):
    """Run the stale-request join on a new batch (event times in microseconds) and return its state row count."""

    def run_batch(lines, changes, salts):
        lines = create_df(spark, lines, "request_no long, line string, at long")
        changes = create_df(
            spark, changes, "change_no long, _id long, op string, at long"
        )
        feeds = []
        for feed, df, time_col in (
            ("route_requests", lines, "sent_at"),
            ("node_changes", changes, "_timestamp"),
        ):
            df.withColumn(time_col, F.timestamp_micros("at")).write.mode(
                "append"
            ).parquet(str(tmp_path / feed))
            feeds.append(read_feed(spark, tmp_path / feed, feed))
        job = requests.flag_stale_requests(
            feeds[0], flatten_nodes(feeds[1]), out, salts=salts
        )
        query = start(spark, job, availableNow=True)
        query.awaitTermination()
        return sum(
            op.numRowsTotal
            for op in query.lastProgress.stateOperators
            if "Join" in op.operatorName
        )

    return run_batch


@pytest.mark.parametrize("salts", [2, 4])
def test_edits_and_request_endpoints_are_replicated_once_per_salt(
    spark, send_stale, out, salts
):
    assert send_stale([(1, "5 6", 0)], [(1, 5, "modify", 1)], salts) == 3 * salts
    assert_rows_equal(
        requests.read_stale_matches(spark, out), [(1, 1, 5, "modify", "src")]
    )


@pytest.mark.parametrize(
    "older", [False, True], ids=["new checkpoint", "older checkpoint"]
)
def test_stale_request_join_handles_time_bucket_boundaries_nulls_and_duplicates(
    spark, send_stale, out, older
):
    if older:
        Path(out).mkdir()
        Path(out, "salts").write_text("5")
    lines = [
        (1, "5 5", -1),
        (2, "6 5", 0),
        (None, "7 8", 0),
        (3, "5 6", None),
        (4, None, 0),
    ]
    changes = [
        (1, 5, "modify", 0),
        (2, 5, None, MICROS_PER_DAY - 1),
        (3, 5, "delete", MICROS_PER_DAY),
        (4, 5, "create", MICROS_PER_DAY + 1),
    ]
    changes += [(None, 7, "modify", 1), (5, None, "modify", 1), (6, 5, "modify", None)]

    assert send_stale(lines[:1], changes[2:3], salts=5) == (5 + 10 if older else 4 + 5)
    send_stale(
        [*lines, *lines, (1, "7 7", 0)],
        [*changes, *changes, (3, 8, "modify", 1)],
        salts=2,
    )
    assert_rows_equal(
        requests.read_stale_matches(spark, out),
        [
            (1, 1, 5, "modify", "both"),
            (1, 2, 5, None, "both"),
            (2, 2, 5, None, "dst"),
            (2, 3, 5, "delete", "dst"),
            (None, None, 7, "modify", "src"),
        ],
    )


def test_state_stores_do_not_preallocate_disk_space(spark, data, tmp_path, out):
    data.table("route_requests").write.parquet(str(tmp_path / "in"))
    run_available_now(
        spark,
        requests.track_bursts(read_feed(spark, tmp_path / "in", "route_requests"), out),
    )

    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    )
    assert (
        max(
            manifest.stat().st_blocks * 512
            for manifest in local_dir.rglob("MANIFEST-*")
        )
        < 1 << 20
    )
