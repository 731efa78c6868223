"""Test model accuracy on held-out rows and model behaviour on edge cases."""

import math
import re
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal, create_df, collect_rows
from waymark.models.roads import predict_classes, train_class_model
from waymark.queries import models


@pytest.fixture(scope="module", params=["medium", "odd"])
def data_dir(request):
    """Return the medium or edge-case dataset directory. Accuracy checks need enough held-out rows."""
    return request.getfixturevalue(f"{request.param}_dir")


def to_unit_vector(lat, lon):
    lat, lon = math.radians(lat), math.radians(lon)
    return np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )


@pytest.mark.query("road_class_model")
def test_class_model_beats_majority_class_baseline(result, plain):
    labels = {
        road.id: road.tag("highway")
        for road in plain.roads
        if road.tag("highway") is not None
    }
    train_counts = Counter(label for way_id, label in labels.items() if way_id % 5)
    actual = collect_rows(result)

    assert_rows_equal(
        [row[:2] for row in actual],
        [item for item in labels.items() if item[0] % 5 == 0],
    )
    assert {predicted for *_, predicted in actual} <= train_counts.keys()
    if len(actual) >= 500:
        baseline = mean(
            label == train_counts.most_common(1)[0][0] for _, label, _ in actual
        )
        assert (
            mean(label == predicted for _, label, predicted in actual)
            >= baseline + 0.12
        )


@pytest.mark.query("speed_limit_model")
def test_speed_model_beats_mean_baseline(result, plain):
    matches = {
        road.id: re.fullmatch(r"([1-9][0-9]{0,2})( mph)?", road.tag("maxspeed") or "")
        for road in plain.roads
    }
    limits = {
        way_id: match and int(match[1]) * (1.609344 if match[2] else 1.0)
        for way_id, match in matches.items()
    }
    train_limits = {
        way_id: limit for way_id, limit in limits.items() if limit and way_id % 5
    }
    actual = collect_rows(result)

    assert_rows_equal(
        [row[:2] for row in actual],
        [item for item in limits.items() if item[0] not in train_limits],
    )
    assert all(0 < predicted < math.inf for *_, predicted in actual)
    if len(labelled := [row[1:] for row in actual if row[1]]) >= 200:
        train_mean = mean(train_limits.values())
        baseline = mean(abs(limit - train_mean) for limit, _ in labelled)
        assert (
            mean(abs(limit - predicted) for limit, predicted in labelled)
            <= 0.65 * baseline
        )


@pytest.mark.query("hop_count_model")
def test_hop_model_beats_mean_baseline(result, plain):
    hops = {
        (p[0], p[-1]): len(p) - 1
        for _, p in plain.answers(plain.nodes, plain.edges).values()
        if p
    }
    actual = collect_rows(result)

    assert_rows_equal(
        [row[:3] for row in actual],
        [(*pair, count) for pair, count in hops.items() if pair[1] % 5 == 0],
    )
    assert all(0 <= predicted <= 10 for *_, predicted in actual)
    if len(actual) >= 100:
        train_mean = mean(count for (_, dst), count in hops.items() if dst % 5)
        assert mean(abs(row[2] - row[3]) for row in actual) <= 0.85 * mean(
            abs(row[2] - train_mean) for row in actual
        )


@pytest.mark.query("demand_zones")
def test_demand_zone_clustering_converges(result, plain):
    demand = Counter(
        src for src, _ in plain.requests.values() if src in plain.positions
    )
    actual = collect_rows(result)
    centroids = {zone: to_unit_vector(lat, lon) for _, _, zone, lat, lon in actual}

    assert_rows_equal([row[:2] for row in actual], demand.items())
    assert sorted(centroids) == list(range(8)) and len({row[2:] for row in actual}) == 8
    assignments = [
        (zone, weight, to_unit_vector(*plain.positions[src]))
        for src, weight, zone, *_ in actual
    ]
    for zone, _, point in assignments:
        assert (
            math.dist(point, centroids[zone])
            <= min(math.dist(point, c) for c in centroids.values()) + 1e-12
        )

    def inertia(centres):
        return sum(
            weight * math.dist(point, centres[zone]) ** 2
            for zone, weight, point in assignments
        )

    sums = {
        zone: sum(weight * point for z, weight, point in assignments if z == zone)
        for zone in centroids
    }
    assert inertia(
        {zone: total / np.linalg.norm(total) for zone, total in sums.items()}
    ) >= 0.99 * inertia(centroids)


def test_class_model_learns_high_cardinality_labels(spark, tmp_path):
    rows = [(n, f"class {n % 40}", None, [float(n % 40)] * 4) for n in range(1200)]
    features = create_df(
        spark,
        rows,
        "way_id long, highway string, limit_kmh double, traits array<double>",
    )
    assert train_class_model(features, str(tmp_path))
    assert_rows_equal(
        predict_classes(features, str(tmp_path)).select("way_id", "predicted"),
        [row[:2] for row in rows],
    )


@pytest.mark.parametrize(
    "query",
    [
        models.road_class_model,
        models.speed_limit_model,
        models.hop_count_model,
        models.demand_zones,
    ],
)
def test_results_do_not_depend_on_partitioning(spark, sample_dir, query):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert sorted(collect_rows(query(other_session, sample_dir))) == sorted(
        collect_rows(query(spark, sample_dir))
    )
