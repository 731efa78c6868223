"""Estimate the fraction of each grid cell that is near a road node, using stratified sampling."""

from math import degrees, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import EARTH_RADIUS_M, grid_cell, haversine_m
from waymark.operators.sampling import DEFAULT_SEED, hashed_uniform
from waymark.plans.layout import repartition_by_keys
from waymark.plans.workspace import materialize

CELLS_PER_DEGREE = 100

# Cell join keys. The column index wraps around the globe so that cells match across the antimeridian.
_CELL_KEYS = ["cell_row", "wrapped_col"]
_PATCH_KEYS = [*_CELL_KEYS, "patch_row", "patch_col"]


def estimate_coverage(
    positions: DataFrame,
    radius_m: float = 100.0,
    strata: int = 16,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``n_nodes`` and ``covered_share`` for each grid cell that contains a node.

    ``covered_share`` is the estimated fraction of the cell that is less than ``radius_m`` from any node.
    Each cell is split into ``strata`` by ``strata`` patches, each with one sample point derived from a hash of its keys.
    Nearby sample points can therefore be computed from each node's row, which avoids joining points to nodes.
    """
    position_counts = materialize(positions.groupBy("lat", "lon").count())
    cells = position_counts.groupBy(*grid_cell("cell", CELLS_PER_DEGREE)).agg(
        F.sum("count").alias("n_nodes")
    )
    cells = materialize(_add_wrapped_col(cells))

    nearby_patches = (
        _explode_cells_in_radius(
            repartition_by_keys(position_counts, "lat", "lon"), radius_m
        )
        .join(cells, _CELL_KEYS, "left_semi")
        .withColumn(
            "patch_row", F.explode(_patches_in_radius("lat", "cell_row", strata))
        )
        .withColumn(
            "patch_col", F.explode(_patches_in_radius("lon", "cell_col", strata))
        )
    )
    sample_coords = [_sample_coordinate(axis, strata, seed) for axis in ("row", "col")]
    samples = nearby_patches.groupBy(*_PATCH_KEYS).agg(
        F.min(haversine_m(F.col("lat"), F.col("lon"), *sample_coords)).alias("gap_m")
    )
    coverage = samples.groupBy(*_CELL_KEYS).agg(
        (F.count_if(F.col("gap_m") < radius_m) / strata**2).alias("covered_share")
    )
    return cells.join(coverage, _CELL_KEYS).select(
        "cell_row", "cell_col", "n_nodes", "covered_share"
    )


def _add_wrapped_col(cells: DataFrame) -> DataFrame:
    return cells.withColumn(
        "wrapped_col", F.pmod("cell_col", F.lit(360 * CELLS_PER_DEGREE))
    )


def _explode_cells_in_radius(nodes: DataFrame, radius_m: float) -> DataFrame:
    """Return one row per node and cell in its radius's bounding box. Near a pole the box spans all longitudes."""
    angular_radius = radius_m / EARTH_RADIUS_M
    cos_lat = F.cos(F.radians("lat"))
    lon_radius = F.when(
        cos_lat > sin(angular_radius), F.degrees(F.asin(sin(angular_radius) / cos_lat))
    ).otherwise(180.0)
    return _add_wrapped_col(
        nodes.withColumns(
            {"lat_reach": F.lit(degrees(angular_radius)), "lon_reach": lon_radius}
        )
        .withColumn(
            "cell_row",
            F.explode(F.sequence(*_grid_index_range("lat", CELLS_PER_DEGREE))),
        )
        .withColumn(
            "cell_col",
            F.explode(F.sequence(*_grid_index_range("lon", CELLS_PER_DEGREE))),
        )
    )


def _patches_in_radius(axis: str, cell_index_col: str, strata: int) -> Column:
    """Return the cell-relative indices of the patches within a node's radius along one axis."""
    bounds = [
        bound - F.col(cell_index_col) * strata
        for bound in _grid_index_range(axis, CELLS_PER_DEGREE * strata)
    ]
    return F.sequence(
        *[F.greatest(F.least(bound, F.lit(strata - 1)), F.lit(0)) for bound in bounds]
    )


def _grid_index_range(axis: str, steps_per_degree: int) -> tuple[Column, Column]:
    """Return the first and last grid index within a node's radius along one axis."""
    coord = F.col(axis)
    radius_deg = F.col(f"{axis}_reach")
    return F.floor((coord - radius_deg) * steps_per_degree), F.floor(
        (coord + radius_deg) * steps_per_degree
    )


def _sample_coordinate(axis: str, strata: int, seed: int) -> Column:
    jitter = hashed_uniform(f"{seed}:{axis}", *_PATCH_KEYS)
    return (
        F.col(f"cell_{axis}") + (F.col(f"patch_{axis}") + jitter) / strata
    ) / CELLS_PER_DEGREE
