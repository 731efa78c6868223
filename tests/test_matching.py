import random

import pytest

from tests.support.compare import assert_rows_equal, create_df, collect_rows
from waymark.operators.roadmap import RoadMap
from waymark.spatial import matching
from waymark.spatial.matching import match_traces

NODES_SCHEMA = "read_no long, id long, lat double, lon double"
WAYS_SCHEMA = "read_no long, way_id long, refs array<long>, tag_keys array<string>, tag_vals array<string>"
GPS_FIXES_SCHEMA = "trip long, seq int, lat double, lon double"


def make_one_way_map(spark, positions: dict, edges) -> RoadMap:
    nodes_df = create_df(
        spark, [(n, n, *coords) for n, coords in positions.items()], NODES_SCHEMA
    )
    roads = [
        (n, n, list(edge), ["highway", "oneway"], ["path", "yes"])
        for n, edge in enumerate(edges)
    ]
    return RoadMap(nodes_df, create_df(spark, roads, WAYS_SCHEMA))


def test_matches_gps_fixes_to_connected_edges_across_antimeridian(spark):
    # Street 1 - 2 - 3 - 4 runs east across the antimeridian. Disconnected road 5 - 6 is 22 m north of its middle edge.
    positions = [
        (0.0, 179.9985),
        (0.0, 179.9995),
        (0.0, -179.9995),
        (0.0, -179.9985),
        (2e-4, 179.9995),
        (2e-4, -179.9995),
    ]
    nodes_df = create_df(
        spark, [(n, n, *coords) for n, coords in enumerate(positions, 1)], NODES_SCHEMA
    )
    roads = [
        (n, n, refs, ["highway"], ["path"])
        for n, refs in enumerate([[1, 2, 3, 4], [5, 6]])
    ]
    road_map = RoadMap(nodes_df, create_df(spark, roads, WAYS_SCHEMA))
    trips = {
        "east": [(0.0, 179.999), (1.9e-4, 180.0001), (0.0, -179.999)],
        "west, once 100 m off": [(0.0, -179.999), (9e-4, 180.0), (0.0, 179.999)],
        "with a lost fix": [(0.0, 179.999), (0.0, 180.0), (None, None)],
    }
    rows = [
        (trip, 10 * seq, *coords)
        for trip, fixes in trips.items()
        for seq, coords in enumerate(fixes)
    ]
    matched_df = match_traces(
        road_map,
        create_df(spark, rows, "trip string, seq int, lat double, lon double"),
        (40, 160),
    )
    expected_edges = [
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 3),
        (3, 2),
        (2, 1),
        (1, 2),
        (2, 3),
        (None, None),
    ]
    assert_rows_equal(
        matched_df, [(*row[:2], *edge) for row, edge in zip(rows, expected_edges)]
    )


@pytest.mark.parametrize(
    "crowd, bypass", [(700, []), (50, [(9001, 9010), (9010, 9011), (9011, 9004)])]
)
def test_matches_traversed_edge_among_colocated_edges_with_smaller_ids(
    spark, crowd, bypass
):
    # The street's middle edge and `crowd` other edges all lie at (0, 0). The bypass is also connected, but 22 m north.
    positions = {n: (0.0, 0.0) for n in (*range(2 * crowd), 9002, 9003)}
    positions |= {
        9001: (0.0, -0.02),
        9004: (0.0, 0.02),
        9010: (2e-4, 0.0),
        9011: (2e-4, 0.0),
    }
    street_edges = [(9001, 9002), (9002, 9003), (9003, 9004)]
    road_map = make_one_way_map(
        spark,
        positions,
        [*street_edges, *bypass, *((2 * n, 2 * n + 1) for n in range(crowd))],
    )
    fixes_df = create_df(
        spark,
        [(1, seq, 0.0, lon) for seq, lon in enumerate([-0.01, 0.0, 0.01])],
        GPS_FIXES_SCHEMA,
    )
    assert_rows_equal(
        match_traces(road_map, fixes_df),
        [(1, seq, *edge) for seq, edge in enumerate(street_edges)],
    )


def test_join_based_and_in_row_transitions_give_same_matches(spark, monkeypatch):
    rng = random.Random(3)
    positions = {
        n: (rng.randrange(6) * 4e-4, rng.randrange(6) * 4e-4) for n in range(30)
    }
    road_map = make_one_way_map(
        spark, positions, [rng.sample(range(30), 2) for _ in range(45)]
    )
    fix_keys = [(trip, seq) for trip in range(80) for seq in range(1 + trip % 4)]
    fixes_df = create_df(
        spark,
        [(*key, rng.uniform(0, 2e-3), rng.uniform(0, 2e-3)) for key in fix_keys],
        GPS_FIXES_SCHEMA,
    )
    in_row_matches = collect_rows(match_traces(road_map, fixes_df, (40,)))
    monkeypatch.setattr(matching, "_ROW_EDGES", 5)
    assert_rows_equal(match_traces(road_map, fixes_df, (40,)), in_row_matches)
