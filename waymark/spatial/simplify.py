"""Simplify road lines for display (Douglas and Peucker, 1973)."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from waymark.functions.geo import EARTH_RADIUS_M

# Serialize the helpers below with the task closure so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simplify_lines(lines: DataFrame, tolerance_m: float = 5.0) -> DataFrame:
    """Simplify complete road lines, returning ``(way_id, n_points, kept)`` with the retained node ids in ``kept``.

    Every dropped point is within ``tolerance_m`` of the simplified line.
    """

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["points"].flatten()
            point_counts = batch["n_points"].to_numpy()
            offsets = np.concatenate([[0], np.cumsum(point_counts)])
            projected_points = _project_to_plane(
                points.field("lat").to_numpy(), points.field("lon").to_numpy(), offsets
            )
            retained_indices = _douglas_peucker_indices(
                projected_points, offsets, tolerance_m
            )
            retained_ids = pa.ListArray.from_arrays(
                np.searchsorted(retained_indices, offsets),
                points.field("id").take(retained_indices),
            )
            yield batch.drop_columns(["points"]).append_column("kept", retained_ids)

    complete_lines = lines.filter("n_points >= 2 AND n_missing = 0").select(
        "way_id", "n_points", "points"
    )
    return complete_lines.mapInArrow(
        simplify_batches, "way_id long, n_points int, kept array<long>"
    )


def _project_to_plane(
    lat: np.ndarray, lon: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Project points to complex numbers: metres east (real) and north (imaginary) of their road's first point."""
    origin_indices = np.repeat(offsets[:-1], np.diff(offsets))
    delta_lon = lon - lon[origin_indices]
    delta_lon -= 360 * np.round(delta_lon / 360)
    return EARTH_RADIUS_M * (
        np.cos(np.radians(lat[origin_indices])) * np.radians(delta_lon)
        + 1j * np.radians(lat - lat[origin_indices])
    )


def _douglas_peucker_indices(
    points: np.ndarray, offsets: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return the sorted indices of the retained points. Each level of splits is vectorized across all roads."""
    low, high = offsets[:-1], offsets[1:] - 1
    retained = [low, high]
    while (has_interior := high - low > 1).any():
        low, high = low[has_interior], high[has_interior]
        n_interior = high - low - 1
        span_starts = np.cumsum(n_interior) - n_interior
        span_ids = np.repeat(np.arange(len(low)), n_interior)
        interior_indices = np.arange(len(span_ids)) + (low + 1 - span_starts)[span_ids]
        displacement = points[interior_indices] - points[low[span_ids]]
        chord = (points[high] - points[low])[span_ids]
        chord_fraction = (displacement / np.where(chord == 0, 1, chord)).real.clip(0, 1)
        distance = np.abs(displacement - chord_fraction * chord).round(3)
        farthest = np.lexsort((-distance, span_ids))[span_starts]
        needs_split = distance[farthest] > tolerance_m
        retained.append(interior_indices[farthest[needs_split]])
        low = np.concatenate([low[needs_split], retained[-1]])
        high = np.concatenate([retained[-1], high[needs_split]])
    return np.sort(np.concatenate(retained))
