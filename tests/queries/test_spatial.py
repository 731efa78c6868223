"""Test spatial and approximate queries against exact reference computations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, collect_rows


def to_cartesian(lat, lon):
    lat, lon = np.radians(lat), np.radians(lon)
    return 6371000 * np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


@pytest.mark.query("unjoined_crossings")
def test_unjoined_crossings(result, plain):
    surface_roads = [
        road
        for road in plain.roads
        if {road.tag("bridge"), road.tag("tunnel")} <= {None, "no"}
    ]
    expected = bf.crossing_rows(
        [segment for road in surface_roads for segment in road.segments],
        plain.positions,
    )
    assert_rows_equal(result, expected)


@pytest.mark.query("simplify_roads")
def test_simplify_roads(result, plain):
    expected = []
    for road in (
        road
        for road in plain.roads
        if len(road.refs) >= 2 and set(road.refs) <= plain.positions.keys()
    ):
        lat0, lon0 = plain.positions[road.refs[0]]
        offsets = [
            (math.remainder(lon - lon0, 360), lat - lat0)
            for lat, lon in map(plain.positions.get, road.refs)
        ]
        lon_scale = math.cos(math.radians(lat0))
        points = [
            (6371000 * lon_scale * math.radians(east), 6371000 * math.radians(north))
            for east, north in offsets
        ]
        simplified_refs = [
            road.refs[i]
            for i in [*bf.douglas_peucker_indices(points, 0, len(points) - 1), -1]
        ]
        expected.append(
            (
                road.id,
                len(points),
                len(simplified_refs),
                " ".join(map(str, simplified_refs)),
            )
        )
    assert_rows_equal(result, expected)


@pytest.mark.query("road_coverage_estimate")
def test_coverage_estimate_is_close_to_fine_grid_reference(result, plain):
    road_node_ids = {
        ref for way in plain.way_rows if way.is_road for ref in way.refs
    } & plain.positions.keys()
    coords = np.array([plain.positions[node_id] for node_id in road_node_ids])
    node_points = to_cartesian(*coords.T)
    offsets = (np.arange(40) + 0.5) / 40
    actual, errors = collect_rows(result), []
    for row, col, _, coverage in actual:
        grid_points = to_cartesian(
            *np.meshgrid((row + offsets) / 100, (col + offsets) / 100)
        ).reshape(-1, 1, 3)
        nearby = node_points[
            np.linalg.norm(node_points - grid_points.mean(axis=0), axis=1) < 1000
        ]
        errors.append(
            abs(
                coverage
                - (
                    np.linalg.norm(grid_points - nearby, axis=2).min(axis=1) < 100
                ).mean()
            )
        )

    cell_counts = Counter(
        (math.floor(lat * 100), math.floor(lon * 100)) for lat, lon in coords
    )
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*cell, count) for cell, count in cell_counts.items()],
    )
    assert max(errors) <= 0.15 and np.mean(errors) <= 0.03


@pytest.mark.query("approx_segment_length_quantiles")
def test_segment_quantile_rank_error_is_within_half_percent(result, plain):
    positions = plain.positions
    lengths = defaultdict(list)
    for road in plain.roads:
        for a, b in (
            segment for segment in road.segments if positions.keys() >= set(segment)
        ):
            lengths[road.tag("highway") or ""].append(
                bf.haversine_metres(positions[a], positions[b])
            )
    actual = collect_rows(result)

    assert_rows_equal(
        [row[:2] for row in actual],
        [(highway, len(values)) for highway, values in lengths.items()],
    )
    for highway, n, *estimates in actual:
        sorted_lengths = sorted(lengths[highway])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * n))
            max_rank = min(n, math.ceil((quantile + 0.005) * n))
            assert (
                sorted_lengths[min_rank - 1] - 1e-6
                <= estimate
                <= sorted_lengths[max_rank - 1] + 1e-6
            )


@pytest.mark.query("approx_daily_demand")
def test_daily_demand_is_within_five_percent(result, plain):
    period_requests = defaultdict(set)
    for row in plain.table("route_requests"):
        for period in (
            ("all", str(row["sent_at"].date()))
            if row["sent_at"] and bf.parse_request(row["line"])
            else ()
        ):
            period_requests[period].add(row["request_no"])
    actual = collect_rows(result)

    assert_rows_equal(
        [row[:2] for row in actual],
        [(period, len(ids)) for period, ids in period_requests.items()],
    )
    for period, _, n_origins, n_pairs in actual:
        pairs = {plain.requests[request_no] for request_no in period_requests[period]}
        for estimate, exact in (
            (n_origins, len({src for src, _ in pairs})),
            (n_pairs, len(pairs)),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
