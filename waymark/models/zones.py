"""Weighted spherical k-means for suggesting depot sites.

Only the centres are collected to the driver. Sums use decimal arithmetic and ties are broken by position,
so the zones are independent of row order and partitioning.
"""

from math import atan2, degrees, hypot

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import to_cartesian
from waymark.models.training import SEED
from waymark.operators.sampling import hashed_uniform
from waymark.plans.workspace import materialize
from waymark.sources.store import Table

# Convergence threshold: stop when another iteration would reduce the cost by less than this fraction.
TOLERANCE = 0.002

_AXES = ("x", "y", "z")
_EXACT_DECIMAL_TYPE = "decimal(38,20)"

Point = tuple[float, float, float]


def cluster_origins(
    requests: DataFrame, positions: DataFrame, path: str, n_zones: int = 8
) -> DataFrame:
    """Return ``(src, n_requests, zone_no, center_lat, center_lon)`` for each origin that has coordinates.

    The cluster centres are also written to a table at ``path``.
    """
    demand = requests.groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("weight")
    )
    origins = materialize(demand.join(positions, "id").withColumns(to_cartesian()))
    points = origins.select(*_AXES, "weight").persist()
    try:
        centres = fit_centres(points, n_zones)
    finally:
        points.unpersist()

    centre_coords = [
        [degrees(atan2(z, hypot(x, y))), degrees(atan2(y, x))] for x, y, z in centres
    ]
    spark = requests.sparkSession
    sites = spark.range(1).select(
        F.posexplode(F.lit(centre_coords).cast("array<array<double>>")).alias(
            "zone_no", "at"
        )
    )
    centres_table = Table(spark, path).replace(
        sites.selectExpr("zone_no", "at[0] AS center_lat", "at[1] AS center_lon")
    )
    assignments = origins.select(
        F.col("id").alias("src"),
        F.col("weight").alias("n_requests"),
        _nearest_centre(centres).zone_no.alias("zone_no"),
    )
    return assignments.join(centres_table.read(), "zone_no").select(
        "src", "n_requests", "zone_no", "center_lat", "center_lon"
    )


def fit_centres(points: DataFrame, k: int) -> list[Point]:
    """Fit up to ``k`` cluster centres to ``(x, y, z, weight)`` points, leaving no cluster empty."""
    centres = []
    while True:
        centres = _sample_missing_centres(points, centres, k)
        weighted_sums = [
            F.sum((F.col("weight") * F.col(axis)).cast(_EXACT_DECIMAL_TYPE))
            .cast("double")
            .alias(axis)
            for axis in _AXES
        ]
        cost = (
            F.sum((F.col("weight") * F.col("gap")).cast(_EXACT_DECIMAL_TYPE))
            .cast("double")
            .alias("cost")
        )
        assignments = points.select(
            "*", _nearest_centre(centres).alias("nearest")
        ).select("*", "nearest.*")
        zones = assignments.groupBy("zone_no").agg(*weighted_sums, cost).collect()

        new_centres, cost_reduction = [], 0.0
        for zone in sorted(zones):
            old_centre, norm = centres[zone.zone_no], hypot(zone.x, zone.y, zone.z)
            new_centres.append(
                tuple(zone[axis] / norm for axis in _AXES)
                if norm and zone.cost
                else old_centre
            )
            cost_reduction += norm * sum(
                (a - b) ** 2 for a, b in zip(old_centre, new_centres[-1])
            )
        if len(zones) == len(centres) and cost_reduction <= TOLERANCE * sum(
            zone.cost for zone in sorted(zones)
        ):
            return centres
        centres = new_centres


def _sample_missing_centres(
    points: DataFrame, centres: list[Point], k: int
) -> list[Point]:
    """Add centres using k-means++: sample points in proportion to their weight times squared distance."""
    while len(centres) < k:
        uniform = 1 - hashed_uniform(f"{SEED}:{len(centres)}", *_AXES)
        squared_distance = _nearest_centre(centres).gap if centres else F.lit(1.0)
        sampling_key = F.struct(
            (-F.log(uniform) / (F.col("weight") * F.col("gap"))).alias("ticket"), *_AXES
        )
        sampled_point = (
            points.withColumn("gap", squared_distance)
            .filter("gap > 0")
            .agg(F.min(sampling_key))
            .first()[0]
        )
        if sampled_point is None:
            break
        centres = [*centres, tuple(sampled_point[axis] for axis in _AXES)]
    return centres


def _nearest_centre(centres: list[Point]) -> Column:
    """Return ``struct(gap, zone_no)`` for the nearest centre, where ``gap`` is the squared Euclidean distance."""

    def distance_to_centre(centre: Column, zone_no: Column) -> Column:
        deltas = [F.col(axis) - centre[i] for i, axis in enumerate(_AXES)]
        return F.struct(
            sum(delta * delta for delta in deltas).alias("gap"),
            zone_no.alias("zone_no"),
        )

    return F.array_min(
        F.transform(
            F.lit([list(centre) for centre in centres]).cast("array<array<double>>"),
            distance_to_centre,
        )
    )
