"""End-to-end tests for the routing jobs on a synthetic ten-node map."""

import os

import pytest

from tests.support.compare import assert_rows_equal, create_df
from tests.support.graphs import create_graph
from waymark.cli import main
from waymark.jobs import routes
from waymark.jobs.routes import (
    inferred_route_job,
    resumable_route_job,
    route_job,
    write_routes,
)

MAP = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6">
  <node id="1" lat="0.000" lon="0.000"/>
  <node id="2" lat="0.000" lon="0.001"><tag k="highway" v="crossing"/></node>
  <node id="3" lat="0.001" lon="0.001"/>
  <node id="4" lat="0.001" lon="0.002"/>
  <node id="5" lat="0.001" lon="0.003"/>
  <node id="6" lat="0.002" lon="0.001"/>
  <node id="7" lat="0.003" lon="0.001"/>
  <node id="8" lat="0.005" lon="0.005"/>
  <node id="9" lat="0.006" lon="0.006"/>
  <node id="10" lat="0.001" lon="0.000"/>
  <way id="101"><nd ref="1"/><nd ref="2"/><nd ref="3"/><tag k="highway" v="primary"/></way>
  <way id="102"><nd ref="1"/><nd ref="10"/><nd ref="3"/><tag k="highway" v="footway"/><tag k="oneway" v="no"/></way>
  <way id="103"><nd ref="3"/><nd ref="4"/><nd ref="5"/><tag k="oneway" v="yes"/><tag k="highway" v="service"/></way>
  <way id="104"><nd ref="3"/><nd ref="6"/><tag k="highway" v="service"/><tag k="oneway" v=" yes "/></way>
  <way id="105">
    <nd ref="6"/><nd ref="7"/><tag k="highway" v="path"/><tag k="oneway" v="no"/><tag k="oneway" v="yes"/>
  </way>
  <way id="106"><nd ref="1"/><nd ref="2"/><nd ref="2"/><tag k="highway" v="primary"/></way>
  <way id="107"><nd ref="8"/><tag k="highway" v="path"/></way>
  <way id="108"><nd ref="7"/><nd ref="9900000000"/><nd ref="1"/><tag k="highway" v="path"/></way>
  <way id="109"><nd ref="5"/><nd ref="9"/><tag k="building" v="highway"/></way>
  <way id="110"><nd ref="9"/><nd ref="1"/></way>
  <way id="111"><tag k="highway" v="path"/></way>
</osm>
"""
ADJACENCY = "1 2 10 9900000000\n2 1 2 3\n3 2 4 6 10\n4 5\n5\n6 3 7\n7 6 9900000000\n8\n10 1 3\n9900000000 1 7\n"


def prepare_job_paths(base_dir, map_text, request_text):
    (base_dir / "map.osm").write_text(map_text)
    (base_dir / "requests.txt").write_text(request_text)
    return [
        str(base_dir / name)
        for name in ("map.osm", "requests.txt", "out/adjacency.txt", "out/routes.txt")
    ]


def test_route_job_writes_both_files_and_overwrites_on_rerun(spark, tmp_path):
    output_dir = tmp_path / "out"
    route_job(
        spark,
        *prepare_job_paths(
            tmp_path, MAP, "1 5\n5 1\n1  2\n6 3\n7 1\n1 9\n1 9900000000\n9 9\n1 5 \n"
        ),
    )

    assert (output_dir / "adjacency.txt").read_text() == ADJACENCY
    assert (output_dir / "routes.txt").read_text().splitlines() == [
        "1 -> 2 -> 3 -> 4 -> 5",
        "6 -> 3",
        "7 -> 6 -> 3 -> 2 -> 1",
        "9",
        "1 -> 2 -> 3 -> 4 -> 5",
    ]
    assert (
        output_dir / "routes.txt.skipped"
    ).read_text() == "invalid input detected: 1  2\n"

    main(
        ["routes", *prepare_job_paths(tmp_path, MAP, "1 5\n"), "--max-hops", "3"], spark
    )
    assert (output_dir / "adjacency.txt").read_text() == ADJACENCY
    assert (
        (output_dir / "routes.txt").read_text()
        == (output_dir / "routes.txt.skipped").read_text()
        == ""
    )
    assert [name for name in os.listdir(output_dir) if name.startswith(".")] == []


def test_schema_inference_handles_non_repeated_children_and_numeric_tags(
    spark, tmp_path
):
    nodes = '<node id="9" lat="0" lon="0"/><node id="10" lat="0" lon="0.001"/><node id="1"/><node id="4"/>'
    way = '<way id="1"><nd ref="10"/><nd ref="9"/><nd ref="1"/><nd ref="10"/><tag k="highway" v="007"/></way>'
    result = inferred_route_job(
        spark,
        *prepare_job_paths(tmp_path, f"<osm>{nodes}{way}</osm>", "9 10\n4 4\n9 1\n"),
    )

    assert (tmp_path / "out/adjacency.txt").read_text() == "1 10 9\n9 1 10\n10 1 9\n"
    assert (tmp_path / "out/routes.txt").read_text() == "9 -> 10\n9 -> 1\n"
    expected = [
        (0, "found", 111.19492664),
        (1, "unknown_node", None),
        (2, "found", None),
    ]
    assert_rows_equal(result.routes.select("line_no", "status", "length_m"), expected)


def test_adjacency_file_is_published_before_routing_starts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(routes, "batch_routes", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        route_job(spark, *prepare_job_paths(tmp_path, MAP, "1 2\n"))
    assert (tmp_path / "out/adjacency.txt").read_text() == ADJACENCY
    assert not (tmp_path / "out/routes.txt").exists()


def test_routes_can_be_appended_to_a_file(spark, tmp_path):
    path = tmp_path / "routes.txt"
    schema = "line_no long, path array<long>"
    write_routes(
        create_df(spark, [(2, [3]), (1, None), (0, [1, 2])], schema),
        str(path),
        append=True,
    )
    write_routes(
        create_df(spark, [(0, [-1, 5000000000])], schema), str(path), append=True
    )
    assert path.read_text() == "1 -> 2\n3\n-1 -> 5000000000\n"


def test_interrupted_job_resumes_without_missing_or_duplicate_lines(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "routes.txt"
    requests = create_df(
        spark,
        [(40, 2, 3), (7, 1, 3), (9, 3, 1), (100, 1, 3)],
        "request_no long, src long, dst long",
    )
    job_args = (
        create_graph(spark, {(1, 2), (2, 3)}),
        requests,
        str(path),
        str(tmp_path / "progress"),
        2,
    )

    assert not resumable_route_job(*job_args, stop_after=1)
    assert path.read_text() == "1 -> 2 -> 3\n"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            routes,
            "join_text_parts",
            lambda _, part_dirs, __: len(part_dirs) < 2 or 1 / 0,
        )
        resumable_route_job(*job_args)
    assert path.read_text() == "1 -> 2 -> 3\n"

    monkeypatch.setattr(routes, "Router", None)
    assert resumable_route_job(*job_args)
    assert path.read_text() == "1 -> 2 -> 3\n2 -> 3\n1 -> 2 -> 3\n"


def test_inferred_job_publishes_neither_file_unless_both_are_complete(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(routes, "write_routes", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        inferred_route_job(spark, *prepare_job_paths(tmp_path, MAP, "1 2\n"))
    assert os.listdir(tmp_path / "out") == ["routes.txt.skipped"]
