import math

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, create_df, collect_rows
from tests.support.datasets import MALFORMED_LINES
from waymark.functions.geo import distance_between, z_order
from waymark.operators import adjacency, sampling
from waymark.operators.requests import invalid_route_requests, parse_route_requests
from waymark.operators.ways import flag_oneway, get_terminal_nodes, explode_way_segments


def test_segments_and_terminals_skip_nulls_but_not_minus_one(spark):
    ref_lists = [[-1, 2], [1, None, 3, 4], [], [5], None, [6, 6, None]]
    roads = create_df(spark, enumerate(ref_lists), "way_id long, refs array<long>")

    assert_rows_equal(
        explode_way_segments(roads), [(0, 0, -1, 2), (1, 2, 3, 4), (5, 0, 6, 6)]
    )
    assert_rows_equal(get_terminal_nodes(roads), [(0, 2), (1, 4), (3, 5)])


def test_flag_oneway_requires_exact_yes_value(spark):
    values = [["yes"], ["Yes"], ["-1"], ["true"], [None], ["no", "yes"], []]
    roads = create_df(
        spark,
        [(["oneway"] * len(v), v) for v in values],
        "tag_keys array<string>, tag_vals array<string>",
    )

    assert_rows_equal(
        flag_oneway(roads).filter("oneway").select("tag_vals"), [(["yes"],)]
    )
    assert_rows_equal(
        flag_oneway(roads, "any").filter("oneway").select("tag_vals"),
        [(["yes"],), (["no", "yes"],)],
    )
    with pytest.raises(ValueError, match="match"):
        flag_oneway(roads, "last")


def test_request_lines_are_parsed_strictly(spark):
    valid = {
        "1 2": (1, 2),
        "3 4  ": (3, 4),
        f"+{'0' * 40}7 -0": (7, 0),
        f"{-2**63} {2**63 - 1}": (-(2**63), 2**63 - 1),
    }
    malformed = [*MALFORMED_LINES, "1 2\n", "1 2\t", "+ 1", None]
    lines = create_df(spark, zip([*valid, *malformed]), "line string")

    assert_rows_equal(parse_route_requests(lines), valid.values())
    assert_rows_equal(
        invalid_route_requests(lines),
        [(line, f"invalid input detected: {line or ''}") for line in malformed],
    )


def test_distances_are_never_nan(spark):
    cases = [
        (0.0, 0.0, 0.0, 0.0, 0.0),
        (0.0, 0.0, 1.0, 0.0, 111194.926645),
        (60.0, 0.0, 60.0, 1.0, 55596.934071),
        (0.0, 179.5, 0.0, -179.5, 111194.926645),
        (8.0, 0.0, -8.0, 180.0, 20015086.796021),
        *[
            (invalid_lat, 0.0, 0.0, 0.0, None)
            for invalid_lat in (None, math.nan, math.inf)
        ],
    ]
    pairs = create_df(
        spark, cases, "src_lat double, src_lon double, dst_lat double, dst_lon double"
    )
    assert_rows_equal(pairs.withColumn("metres", distance_between()), cases)


def test_z_order_keeps_quadrants_contiguous(spark):
    cells = [
        (row, col, -90 + 22.5 * (row + 0.5), -180 + 22.5 * (col + 0.5))
        for row in range(8)
        for col in range(8)
    ]
    ordered = collect_rows(
        create_df(spark, cells, "row int, col int, lat double, lon double").orderBy(
            z_order()
        )
    )
    for side in (2, 4):
        quadrants = {
            (index // side**2, row // side, col // side)
            for index, (row, col, *_) in enumerate(ordered)
        }
        assert len(quadrants) == len(cells) // side**2


def test_adjacency_lines_sort_numerically_and_round_trip(spark):
    adjacency_df = create_df(
        spark, [(10, [9, -1, 10]), (9, []), (-2, [3])], "id long, neighbors array<long>"
    )
    lines = adjacency.format_adjacency(
        adjacency.sort_adjacency(adjacency.sort_neighbors(adjacency_df))
    )

    assert [line for _, line in collect_rows(lines)] == ["-2 3", "9", "10 -1 9 10"]
    assert_rows_equal(
        adjacency.parse_adjacency(lines), [(10, [-1, 9, 10]), (9, []), (-2, [3])]
    )


def test_sampling_estimates_pi_regardless_of_partitioning(spark):
    ids = sampling.range_source(spark, slices=3, per_slice=10_000)
    baseline, repartitioned = (
        sampling.hit_ratio(
            sampling.flag_in_circle(sampling.add_uniform_points(df, "id"))
        ).first()
        for df in (ids, ids.repartition(5))
    )
    assert (
        baseline == repartitioned
        and baseline.n == 30_000
        and baseline.estimate == pytest.approx(math.pi, abs=0.04)
    )
    assert_rows_equal(
        ids.groupBy("slice_no").agg(F.min("id")), [(0, 0), (1, 10_000), (2, 20_000)]
    )


def test_points_without_key_are_uniformly_distributed(spark):
    points = sampling.flag_in_circle(
        sampling.add_uniform_points(sampling.range_source(spark, slices=10), key=None)
    )
    assert sampling.hit_ratio(points).first().estimate == pytest.approx(
        math.pi, abs=0.01
    )
