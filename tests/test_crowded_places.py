"""Tests for spatial joins on skewed data concentrated in one location."""

import math
import random

from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, create_df, collect_rows
from tests.support.graphs import create_positions_df
from waymark.spatial.crossings import find_crossing_segments
from waymark.spatial.nearest import find_knn_candidates


def test_knn_finds_nearest_sites_in_dense_cluster_on_antimeridian(spark):
    rng = random.Random(0)

    def sample_point(stddev):
        return 60 + rng.gauss(0, stddev), (rng.gauss(0, stddev) % 360) - 180

    points = [
        *[(60.0, 180.0)] * 500,
        *[sample_point(1e-5) for _ in range(800)],
        *[sample_point(3e-3) for _ in range(200)],
    ]
    sites = dict(enumerate(points))
    queries = {*points[495:540], *[sample_point(8e-3) for _ in range(60)]}
    queries_df = create_df(spark, queries, "lat double, lon double")
    result_rows = collect_rows(
        find_knn_candidates(
            queries_df,
            create_positions_df(spark, sites),
            radius_m=300,
            k=2,
            box_sites=16,
        )
    )

    for query in queries:
        expected = sorted(
            (distance, site)
            for site, coords in sites.items()
            if (distance := bf.haversine_metres(query, coords)) <= 300
        )[:2]
        candidates = sorted(
            (distance, site)
            for *coords, site, distance in result_rows
            if tuple(coords) == query
        )[:2]
        assert [site for _, site in candidates] == [site for _, site in expected]
    assert len(result_rows) < 40 * len(queries)


def test_crossings_with_star_graph_duplicate_and_globe_spanning_segments(spark):
    positions = {
        0: (1.0, 1.0),
        **{n: (1 + 1e-4 * math.sin(n), 1 + 1e-4 * math.cos(n)) for n in range(1, 41)},
    }
    positions |= {50: (1.0000003, 0.9), 51: (1.0000003, 1.1), 52: (1.0000003, 0.9)}
    positions |= {53: (0.9, 1.00005), 54: (1.1, 1.00005)}
    positions |= {
        60: (-88.0, -88.00002),
        61: (90.0, 89.99998),
        62: (0.0, -179.0),
        63: (2.0, 179.0),
    }
    segments = [
        *((0, n) for n in range(1, 41)),
        (50, 51),
        (52, 51),
        (53, 54),
        (60, 61),
        (62, 63),
    ]
    schema = "refs array<long>, tag_keys array<string>, tag_vals array<string>"
    roads_df = create_df(spark, [(list(pair), [], []) for pair in segments], schema)

    result_df = find_crossing_segments(
        roads_df, create_positions_df(spark, positions), square_shapes=4
    )
    assert_rows_equal(result_df, bf.crossing_rows(segments, positions))


def test_crossings_between_star_graphs_of_equal_and_different_sizes(spark):
    rng = random.Random(1)
    positions = {
        0: (1.0000010, 1.0000010),
        1: (1.0000020, 1.0000040),
        2: (1.0000045, 1.0000025),
    }
    positions |= {
        n: (1 + rng.uniform(-2e-5, 2e-5), 1 + rng.uniform(-2e-5, 2e-5))
        for n in range(10, 80)
    }
    segments = [(0 if n < 40 else 1 if n < 70 else 2, n) for n in range(10, 80)] + [
        (0, 1),
        (1, 2),
    ]
    schema = "refs array<long>, tag_keys array<string>, tag_vals array<string>"
    roads_df = create_df(spark, [(list(pair), [], []) for pair in segments], schema)

    expected = bf.crossing_rows(segments, positions)
    assert len(expected) > len(segments)
    assert_rows_equal(
        find_crossing_segments(
            roads_df, create_positions_df(spark, positions), square_shapes=4
        ),
        expected,
    )


def test_knn_skips_bounding_boxes_for_sparse_sites(spark, monkeypatch):
    box_calls = []
    monkeypatch.setattr(
        "waymark.spatial.nearest._boxes", lambda *args: box_calls.append(args)
    )
    sites_df = create_positions_df(spark, {n: (0.001 * n, 7.0) for n in range(300)})
    result_df = find_knn_candidates(
        create_df(spark, [(0.10001, 7.0)], "lat double, lon double"),
        sites_df,
        radius_m=5,
    )
    assert_rows_equal(result_df.select("site_id"), [(100,)])
    assert not box_calls
