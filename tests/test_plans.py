"""Tests for physical query plans and the storage location of intermediate data."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from waymark.cli import main
from waymark.plans.joins import skew_aware_join
from waymark.plans.workspace import materialize, scratch_scope, get_checkpoint_dir
from waymark.queries import graph, quality, requests, spatial, text


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query", [graph.road_ways, graph.road_segments, text.lines_containing]
)
def test_row_wise_queries_do_not_shuffle(plan, query):
    assert "Exchange" not in plan(query)


@pytest.mark.parametrize(
    "query",
    [
        graph.edge_lengths,
        requests.demand_matrix,
        quality.editor_sessions,
        quality.tag_usage,
        spatial.road_length_by_class,
    ],
)
def test_joins_and_aggregations_stay_parallel_and_in_the_jvm(plan, query):
    plan_text = plan(query)
    assert [
        keyword
        for keyword in ("Cartesian", "NestedLoop", "SinglePartition", "Python")
        if keyword in plan_text
    ] == []


def test_latest_nodes_uses_column_pruning_and_partial_aggregation(plan):
    plan_text = plan(graph.latest_nodes)
    assert (
        "ReadSchema: struct<read_no:bigint,_id:bigint,_lat:double,_lon:double>"
        in plan_text
    )
    assert "partial_max_by" in plan_text and "SortAggregate" not in plan_text


def test_top_tag_values_are_limited_before_the_shuffle(plan):
    assert "row_number(), 5, Partial" in plan(quality.tag_usage)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [
            Path(urlparse(file).path)
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and outer_df.count() == 3


def test_skew_aware_join_splits_hot_key_across_tasks(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined = skew_aware_join(skewed_df, skewed_df.groupBy("key").count(), "key")

    assert len(joined.collect()) == 60_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_cli_lists_and_runs_queries(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert "\nbatch_routes: Each request's status" in capsys.readouterr().out
    main(
        ["query", "sample_hit_ratio", sample_dir, "--out", str(tmp_path / "result")],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "n",
        "hits",
        "estimate",
    ]
