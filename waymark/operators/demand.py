"""Route demand aggregated by location and time. Inputs have one row per valid request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.arrays import rows
from waymark.functions.geo import distance_between, grid_cell
from waymark.functions.times import utc_date
from waymark.operators.nodes import attach_coordinates
from waymark.plans.workspace import materialize_with_count

ENDPOINT_COLUMNS = ("src", "dst")

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14


def origin_destination_matrix(
    requests: DataFrame, positions: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Compute request count, distinct pair count and mean direct distance (meters) per ordered pair of grid cells."""
    pairs = attach_coordinates(requests.groupBy(*ENDPOINT_COLUMNS).count(), positions)
    cell_cols = [
        column
        for end in ENDPOINT_COLUMNS
        for column in grid_cell(end, cells_per_degree, f"{end}_lat", f"{end}_lon")
    ]
    return pairs.groupBy(*cell_cols).agg(
        F.sum("count").alias("n_requests"),
        F.count("*").alias("n_pairs"),
        (F.sum(F.col("count") * distance_between()) / F.sum("count")).alias(
            "mean_direct_m"
        ),
    )


def daily_demand(requests: DataFrame) -> DataFrame:
    """Count requests and estimate distinct origins and pairs, per UTC day and overall (``period`` is ``all``).

    Each day has one HyperLogLog sketch per estimate, and the total is their union.
    """
    daily = (
        requests.dropna(subset="sent_at")
        .groupBy(utc_date("sent_at").cast("string").alias("period"))
        .agg(
            F.count("*").alias("n_requests"),
            F.hll_sketch_agg("src", _SKETCH_BITS).alias("origins"),
            F.hll_sketch_agg(F.xxhash64(*ENDPOINT_COLUMNS), _SKETCH_BITS).alias(
                "pairs"
            ),
        )
    )
    total = daily.agg(
        F.lit("all"),
        F.coalesce(F.sum("n_requests"), F.lit(0)),
        F.hll_union_agg("origins"),
        F.hll_union_agg("pairs"),
    )
    estimates = [
        F.hll_sketch_estimate(name).alias(f"n_{name}") for name in ("origins", "pairs")
    ]
    return daily.union(total).select("period", "n_requests", *estimates)


def find_frequent_endpoints(
    requests: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return ``(endpoint, id, n_requests)`` for origins or destinations whose request share is at least ``min_support``.

    A Misra-Gries summary yields at most ``2 / min_support`` candidates per endpoint column, with no false negatives.
    Only the candidates are then counted, so the long tail of ids is never shuffled.
    """
    pairs, n_requests = materialize_with_count(requests.select(*ENDPOINT_COLUMNS))
    summary = pairs.freqItems(list(ENDPOINT_COLUMNS), min_support / 2)
    candidates = summary.select(
        rows(
            *[
                {"endpoint": F.lit(end), "ids": f"{end}_freqItems"}
                for end in ENDPOINT_COLUMNS
            ]
        )
    )
    candidates = candidates.select("endpoint", F.explode("ids").alias("id"))
    endpoints = pairs.select(
        rows(*[{"endpoint": F.lit(end), "id": end} for end in ENDPOINT_COLUMNS])
    )
    counts = (
        endpoints.join(candidates, ["endpoint", "id"], "left_semi")
        .groupBy("endpoint", "id")
        .count()
    )
    return counts.filter(
        F.col("count") / max(n_requests, 1) >= min_support
    ).withColumnRenamed("count", "n_requests")
