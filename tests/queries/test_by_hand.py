"""Hand-computed results on a small synthetic map, for queries otherwise checked only against reference SQL.

All nodes lie on the equator, so 0.001 degrees equals STEP_M. Roads: 1 - 2 - 3 (Main), 1 - 4 - 3 (tagged oneway=-1),
an overlapping 2 > 3, 3 > 5 (Side), and 6 - 7 - 99, where 6 has the same coordinates as 5 and 99 is missing.
"""

import math
from datetime import timedelta

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.datasets import START_TIME, write_dataset
from waymark.jobs.repair import read_repair_log, repair_map
from waymark.sources.dataset import Dataset

STEP_M = 6371000 * math.radians(0.001)
HOUR = timedelta(hours=1)
LATER = START_TIME + timedelta(hours=2, seconds=1)
LONGITUDES = {
    1: 0.0,
    2: 0.001,
    3: 0.002,
    4: 0.012,
    5: 0.004,
    6: 0.004,
    7: 0.006,
    8: None,
}
WAYS = {
    10: ([1, 2, 3], {"highway": "primary", "name": "Main"}),
    11: ([3, 5], {"highway": "service", "name": "Side", "oneway": "yes"}),
    12: ([1, 4, 3], {"highway": "primary", "oneway": "-1"}),
    13: ([6, 7, 99], {"highway": "service"}),
    14: ([2, 3], {"highway": "path", "oneway": "yes"}),
    15: ([8], {}),
}

EXPECTED = {
    "alternative_routes": [
        *[
            (n, rank, 3, f"1 -> {via} -> 3 -> 5")
            for n in (1, 2)
            for rank, via in ((1, 2), (2, 4))
        ],
        (3, 1, 2, "4 -> 1 -> 2"),
        (3, 2, 2, "4 -> 3 -> 2"),
    ],
    "route_detours": [
        *[(n, 3, 4 * STEP_M, 4 * STEP_M, 1.0) for n in (1, 2)],
        (3, 2, 13 * STEP_M, 11 * STEP_M, 13 / 11),
    ],
    "route_directions": [
        *[
            (n, *leg)
            for n in (1, 2)
            for leg in ((0, "Main", 1, 3, 2), (1, "Side", 3, 5, 1))
        ],
        (3, 0, None, 4, 1, 1),
        (3, 1, "Main", 1, 2, 1),
    ],
    "edge_route_load": [(1, 2, 3, 2), (2, 3, 2, 1), (3, 5, 2, 1), (4, 1, 1, 1)],
    "turn_restriction_audit": [(21, "via_not_on_to"), (22, "unknown_rule")],
    "origin_reach": [
        (1, 0, 1, 1),
        (1, 1, 2, 3),
        (1, 2, 1, 4),
        (1, 3, 1, 5),
        (4, 0, 1, 1),
        (4, 1, 2, 3),
        (4, 2, 2, 5),
        (5, 0, 1, 1),
    ],
    "degree_distribution": [
        (2, 2, 3, 1),
        (2, 3, 1, 3),
        (1, 0, 1, 5),
        (1, 1, 2, 6),
        (0, 0, 1, 8),
    ],
    "demand_matrix": [(0, 0, 0, 0, 3, 2, 4 * STEP_M), (0, 1, 0, 0, 1, 1, 11 * STEP_M)],
    "approx_hot_endpoints": [
        ("src", 1, 2),
        ("src", 4, 1),
        ("src", 5, 1),
        ("dst", 5, 2),
        ("dst", 2, 1),
        ("dst", 1, 1),
    ],
    "tag_usage": [
        ("node", "amenity", 1, "school", 1, 1),
        ("way", "highway", 1, "primary", 2, 3),
        ("way", "highway", 2, "service", 2, 3),
        ("way", "highway", 3, "path", 1, 3),
        ("way", "name", 1, "Main", 1, 2),
        ("way", "name", 2, "Side", 1, 2),
        ("way", "oneway", 1, "yes", 2, 2),
        ("way", "oneway", 2, "-1", 1, 2),
    ],
    "editor_sessions": [
        (7, START_TIME, START_TIME + HOUR, 2, 1),
        (7, LATER, LATER, 1, 1),
    ],
    "map_validation": [
        ("node_repeated", 1, 2),
        ("node_conflict", 1, 2),
        ("node_no_position", 1, 8),
        ("way_too_short", 1, 15),
        ("way_missing_node", 1, 13),
        *[
            (f"way_{rule}", 0, None)
            for rule in ("repeated", "null_ref", "self_loop", "repeated_key")
        ],
    ],
    "dangling_refs": [(99, 1, 13, False)],
    "oneway_tag_audit": [(12, "reversed", "-1")],
    "overlapping_segments": [(2, 3, 2, "10 14", True)],
    "coincident_nodes": [(5, 5, 2), (6, 5, 2)],
    "junction_graph": [
        (10, 0, 1, 2, 1, STEP_M, False),
        (10, 1, 2, 3, 1, STEP_M, False),
        (11, 0, 3, 5, 1, 2 * STEP_M, True),
        (12, 0, 1, 3, 2, 22 * STEP_M, False),
        (13, 0, 6, 99, 2, None, False),
        (14, 0, 2, 3, 1, STEP_M, True),
    ],
    "road_geometries": [
        (10, 3, 0, 2 * STEP_M, 0.0, 0.0, 0.0, 0.002),
        (11, 2, 0, 2 * STEP_M, 0.0, 0.0, 0.002, 0.004),
        (12, 3, 0, 22 * STEP_M, 0.0, 0.0, 0.0, 0.012),
        (13, 2, 1, 2 * STEP_M, 0.0, 0.0, 0.004, 0.006),
        (14, 2, 0, STEP_M, 0.0, 0.0, 0.001, 0.002),
    ],
    "road_length_by_class": [
        ("primary", 2, 24 * STEP_M, 0.0),
        ("service", 2, 4 * STEP_M, 2 * STEP_M),
        ("path", 1, STEP_M, STEP_M),
    ],
    "cell_road_density": [(0, 0, 6, 1, 3, 17 * STEP_M), (0, 1, 1, 0, 0, 11 * STEP_M)],
    "dead_end_gaps": [(5, 6, 0.0), (6, 5, 0.0)],
    "lines_containing": [(1, 0, "ab"), (1, 3, "b b")],
    "latest_nodes": [
        (node, 0.0, lon, 1 + (node == 2)) for node, lon in LONGITUDES.items()
    ],
    "stream_stale_requests": [(1, 1, 5, "modify", "dst"), (4, 1, 5, "modify", "src")],
    "map_repair_job": [
        *[
            (*edge, "kept")
            for edge in ((1, 2), (2, 1), (2, 3), (3, 2), (3, 5), (3, 4), (4, 1))
        ],
        *[(*edge, "removed") for edge in ((1, 4), (4, 3), (6, 7), (7, 6))],
        (5, 7, "added"),
        (7, 5, "added"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    edit_times = {1: START_TIME, 8: START_TIME + HOUR, 3: LATER}
    node_tags = {7: [("amenity", "school")]}
    requests = [
        (1, "1 5", 0),
        (1, "1 5", 0),
        (2, "1 5", 30),
        (3, "4 2", 0),
        (4, "5 1", 0),
        (5, "x", 0),
    ]
    restrictions = [
        (20, 3, "no_left_turn"),
        (21, 2, "only_straight_on"),
        (22, 3, "give_way"),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("village"),
        {
            "map_nodes": [
                (n, n, 0.0, lon, node_tags.get(n), 1, edit_times.get(n), 7)
                for n, lon in LONGITUDES.items()
            ]
            + [(0, 2, 0.0, 0.009, [("amenity", "old")], 5, None, None)],
            "map_ways": [
                (n, n, list(zip(refs)), list(tags.items()), 1, None, None)
                for n, (refs, tags) in WAYS.items()
            ],
            "map_relations": [
                (
                    n,
                    [("way", 10, "from"), ("node", via, "via"), ("way", 11, "to")],
                    [("restriction", rule)],
                )
                for n, via, rule in restrictions
            ],
            "route_requests": [
                (request_no, line, START_TIME + hours * HOUR)
                for request_no, line, hours in requests
            ],
            "node_changes": [
                (1, "modify", 5, 0.0, 0.0, None, 2, START_TIME + 24 * HOUR),
                (2, "delete", 4, None, None, None, 2, START_TIME),
            ],
            "documents": [(1, "ab\r\nB\n\rb b"), (2, None)],
        },
    )


@pytest.mark.parametrize(
    "name", [pytest.param(name, marks=pytest.mark.query(name)) for name in EXPECTED]
)
def test_query_matches_hand_computed_result(result, name):
    assert_rows_equal(result, EXPECTED[name])


def test_repair_map_writes_vertices_and_log(spark, data_dir, tmp_path):
    assert_rows_equal(
        repair_map(Dataset(spark, data_dir).map, str(tmp_path)).vertices,
        zip([1, 2, 3, 4, 5, 7, 8]),
    )
    node_repairs = [
        (kind, None, None, *node_ids)
        for kind, *node_ids in (("gap", 5, 6), ("gap", 6, 5), ("merge", 6, 5))
    ]
    assert_rows_equal(
        read_repair_log(spark, str(tmp_path)),
        [("one_way", 12, "reversed", None, None), *node_repairs],
    )
