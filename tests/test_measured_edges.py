"""Tests for road graph edge lengths."""

from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, create_df
from waymark.operators import roadmap


def test_bidirectional_edge_length_is_computed_once(spark, monkeypatch):
    edge_counts = []
    original_edge_lengths = roadmap.edge_lengths

    def edge_lengths_spy(edges, positions):
        edge_counts.append(edges.count())
        return original_edge_lengths(edges, positions)

    monkeypatch.setattr(roadmap, "edge_lengths", edge_lengths_spy)
    coords = {1: (0.0, 0.0), 2: (0.001, 0.0), 3: (0.001, 0.002)}
    nodes = create_df(
        spark,
        [(n, n, *coords[n]) for n in coords],
        "read_no long, id long, lat double, lon double",
    )
    roads = [
        ([1, 2, 2], ["highway"], ["path"]),
        ([3, 2], ["highway", "oneway"], ["path", "yes"]),
    ]
    ways = create_df(
        spark, roads, "refs array<long>, tag_keys array<string>, tag_vals array<string>"
    )
    expected = [
        (a, b, bf.haversine_metres(coords[a], coords[b]))
        for a, b in ((1, 2), (2, 1), (2, 2), (3, 2))
    ]
    assert_rows_equal(roadmap.RoadMap(nodes, ways).measured_edges, expected)
    assert edge_counts == [3]


def test_pinned_map_scans_nodes_once_across_views(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tags_schema = "tag_keys array<string>, tag_vals array<string>"
    rows = [(n, n % 3, 0.001 * n, 0.0, [], []) for n in range(4)]
    nodes = create_df(
        spark, rows, f"read_no long, id long, lat double, lon double, {tags_schema}"
    )
    ways = create_df(
        spark, [([2, 0], ["highway"], ["path"])], f"refs array<long>, {tags_schema}"
    )
    with roadmap.RoadMap(
        nodes.mapInArrow(count_rows, nodes.schema), ways
    ).pinned() as road_map:
        metres = bf.haversine_metres((0.002, 0.0), (0.003, 0.0))
        assert_rows_equal(road_map.measured_edges, [(0, 2, metres), (2, 0, metres)])
        assert_rows_equal(road_map.road_positions, [(0, 0.003, 0.0), (2, 0.002, 0.0)])
    assert rows_read.value == len(rows)
