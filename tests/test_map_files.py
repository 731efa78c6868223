"""Tests for OSM XML ingestion and export. The malformed elements are synthetic."""

from pathlib import Path

import pytest

from tests.support.compare import assert_rows_equal, create_df
from tests.support.graphs import create_positions_df
from waymark.cli import main
from waymark.jobs import ingest, tiles
from waymark.jobs.ingest import MalformedMapError, IngestedMap, ingest_map
from waymark.jobs.tiles import describe_tiles, export_tiles

ROADS_SCHEMA = (
    "way_id long, refs array<long>, tag_keys array<string>, tag_vals array<string>"
)


def write_map(map_dir: Path, file_name: str, body: str) -> str:
    map_dir.mkdir(exist_ok=True)
    (map_dir / file_name).write_text(f"<osm>{body}</osm>")
    return str(map_dir)


def test_ingest_is_idempotent_across_reruns_and_failures(spark, tmp_path, monkeypatch):
    map_dir = write_map(
        tmp_path / "map",
        "a b.osm",
        '<node id="1"/><node id="x"/><way id="5"><nd ref="2"/><nd/></way>',
    )
    main(["ingest", map_dir, str(tmp_path / "tables")], spark)
    write_map(tmp_path / "map", "b.osm", '<node id="2"/>')
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "_counts", lambda *_: 1 / 0)
        ingest_map(spark, map_dir, str(tmp_path / "tables"))
    write_map(tmp_path / "map", "c.osm", '<node id="3"/>')
    tables = ingest_map(spark, map_dir, str(tmp_path / "tables"))

    assert_rows_equal(tables.nodes.read().select("_id"), [(1,), (2,), (3,)])
    assert_rows_equal(tables.ways.read().select("_id", "nd._ref"), [(5, [2, None])])
    quarantined_df = tables.quarantine.read().selectExpr(
        "kind", "damage", "right(source_file, 5)"
    )
    assert_rows_equal(quarantined_df, [("node", '{"_id":"x"}', "b.osm")])
    assert_rows_equal(
        tables.files.read().drop("source_file"),
        [(1, 1, 2, 1), (1, 0, 0, 0), (1, 0, 0, 0)],
    )


def test_strict_ingest_fails_on_malformed_input_without_writing(spark, tmp_path):
    map_dir = write_map(
        tmp_path / "map", "bad.osm", '<node id="1"/><way id="5"><nd ref="n2"/></way>'
    )
    with pytest.raises(MalformedMapError, match=r"n2.*bad\.osm"):
        ingest_map(spark, map_dir, str(tmp_path / "tables"), strict=True)
    assert not IngestedMap.at(spark, str(tmp_path / "tables")).nodes.exists()


def test_export_tiles_handles_duplicate_null_and_empty_rows(spark, tmp_path):
    way_refs = [
        (1, [1, 1]),
        (1, [2]),
        (2, [1]),
        (2, [1]),
        (None, [3]),
        (3, None),
        (4, []),
        (5, [None, 99]),
        (6, [4]),
    ]
    roads_df = create_df(
        spark, [(*road, ["highway"], [None]) for road in way_refs], ROADS_SCHEMA
    )
    positions = [
        (1, 0.0, 0.0),
        (1, 0.0, 0.0),
        (2, 0.1, 0.0),
        (3, 3.0, 3.0),
        (None, 4.0, 4.0),
    ]
    positions += [(4, 5.0, 5.0), (4, 6.0, 6.0)]
    export_tiles(
        roads_df,
        create_df(spark, positions, "id long, lat double, lon double"),
        str(tmp_path),
    )
    expected = [
        (0, 0, 4, 5, 2, 1),
        (1, 0, 2, 3, 2, 1),
        (50, 50, 1, 1, 2, 1),
        (60, 60, 1, 1, 2, 1),
    ]
    assert_rows_equal(describe_tiles(spark, str(tmp_path)), expected)


def test_road_tile_assignments_are_computed_once(spark, tmp_path, monkeypatch):
    plans = {}

    def capture_plan(elements_df, output_dir, element, partition_by):
        plans[element] = elements_df._jdf.queryExecution().optimizedPlan().toString()

    monkeypatch.setattr(tiles, "write_osm", capture_plan)
    roads_df = create_df(spark, [(7, [1], ["highway"], ["path"])], ROADS_SCHEMA)
    export_tiles(roads_df, create_positions_df(spark, {1: (0.0, 0.0)}), str(tmp_path))
    assert "Aggregate" not in plans["way"]
    assert plans["node"].count("Relation") == 1


def test_export_tiles_cleans_up_shuffle_files(spark, tmp_path):
    roads_df = create_df(spark, [(7, [1], ["highway"], ["path"])], ROADS_SCHEMA)
    positions_df = create_positions_df(spark, {1: (0.0, 0.0)})
    tracker = spark._jsc.sc().env().mapOutputTracker()
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    export_tiles(roads_df, positions_df, str(tmp_path))
    assert not any(
        map(
            tracker.containsShuffle,
            range(first_shuffle_id, spark._jsc.sc().newShuffleId()),
        )
    )


WAYS = [(n, list(range(n)), ["Straße м"], [f"<{n}"]) for n in (0, 3, 400, 1, 250)]
DECOY_MARKUP = "<way id='0'/></way></osm> " * 120


def make_large_map(encoding: str = "UTF-8") -> bytes:
    """Build OSM XML with long ways at several nesting depths.

    The comments, CDATA and processing instruction around them contain decoy markup and span multiple input splits.
    """
    ways = [
        f"<way\nid='{n}' ID='x' user='/>'>{''.join(f'<nd ref={str(ref)!r} REF={str(n)!r}/>' for ref in refs)}"
        f"<tag k='{keys[0]}' v='&lt;{n}'/></way >"
        for n, refs, keys, _ in WAYS
    ]
    body = [
        ways[0],
        f"<!-- {DECOY_MARKUP} ]]> ?> -->",
        f"<x:create a='>'><b>{ways[1]}{ways[2]}</b>{ways[3]}</x:create>",
    ]
    body += [
        f"<note><![CDATA[ <!-- {DECOY_MARKUP}]]></note><?skip {DECOY_MARKUP}?><ways id='8'/>",
        ways[4],
        "<node id='1'/>" * 99,
    ]
    text = f"<?xml version='1.0' encoding='{encoding}'?>\n<osm xmlns:x='urn:x'>{''.join(body)}</osm><!-- {DECOY_MARKUP} -->"
    return text.encode(encoding, "xmlcharrefreplace")
