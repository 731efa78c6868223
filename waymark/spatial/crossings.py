"""Detect ground-level roads that cross without a shared node.

Coordinates are integers in units of 1e-7 degrees, so the intersection test is exact. Segments with the same
endpoint coordinates are deduplicated into one *shape*. Each shape is assigned to the grid tiles it passes
through, dense tiles are subdivided, and shapes are compared only within a tile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.tags import first_tag
from waymark.operators.graph import deduplicate_edges, canonicalize_edges
from waymark.operators.nodes import attach_coordinates
from waymark.operators.ways import explode_way_segments
from waymark.plans.joins import skew_aware_join
from waymark.plans.layout import repartition_by_keys, union_all
from waymark.plans.workspace import materialize, materialize_with_count

UNITS_PER_DEGREE = 10_000_000

# Tiles with more shapes than this are subdivided.
MAX_SHAPES_PER_TILE = 128

# Tile side lengths, from about twelve kilometres down to under a metre.
_TILE_SIZES = (1 << 20, 1 << 14, 1 << 10, 1 << 6)
_SHAPE_COLUMNS = ["x1", "y1", "x2", "y2"]
_OTHER_SHAPE_COLUMNS = [f"other_{name}" for name in _SHAPE_COLUMNS]
_TILE_KEYS = ["col", "row"]


def is_ground_level() -> Column:
    """Return whether a road is neither a bridge nor a tunnel."""
    bridge, tunnel = (
        F.coalesce(first_tag(key), F.lit("no")) for key in ("bridge", "tunnel")
    )
    return (bridge == "no") & (tunnel == "no")


def find_crossing_segments(
    roads: DataFrame, positions: DataFrame, square_shapes: int = MAX_SHAPES_PER_TILE
) -> DataFrame:
    """Return ``(a_low, a_high, b_low, b_high)`` per crossing segment pair. Touching or overlapping does not count."""
    segments = materialize(
        _project_segments(roads.filter(is_ground_level()), positions)
    )
    shapes = segments.select(*_SHAPE_COLUMNS).distinct()
    parent_size = None
    crossing_dfs = []
    for tile_size in _TILE_SIZES:
        tiled_shapes = materialize(_assign_tiles(shapes, tile_size, parent_size))
        is_dense = F.col("count") > square_shapes
        tiles, n_dense = materialize_with_count(
            _find_candidate_tiles(tiled_shapes), is_dense
        )
        sparse_shapes = repartition_by_keys(
            tiled_shapes.join(tiles.filter(~is_dense), _TILE_KEYS, "left_semi"),
            *_TILE_KEYS,
        )
        crossing_dfs.append(
            _join_crossing_shapes(
                sparse_shapes,
                sparse_shapes,
                _TILE_KEYS,
                F.col("x1") <= F.col("other_x1"),
            )
        )
        if not n_dense:
            break
        shapes = tiled_shapes.join(tiles.filter(is_dense), _TILE_KEYS, "left_semi")
        parent_size = tile_size
    else:
        crossing_dfs.append(_find_crossings_in_dense_tiles(shapes, square_shapes))

    pairs = (
        union_all(crossing_dfs)
        .distinct()
        .join(segments.toDF("first", *_SHAPE_COLUMNS), _SHAPE_COLUMNS)
    )
    pairs = pairs.join(
        segments.toDF("second", *_OTHER_SHAPE_COLUMNS), _OTHER_SHAPE_COLUMNS
    )
    ordered_pairs = pairs.select(
        F.least("first", "second").alias("a"), F.greatest("first", "second").alias("b")
    )
    return (
        ordered_pairs.select("a.*", "b.*")
        .toDF("a_low", "a_high", "b_low", "b_high")
        .distinct()
    )


def _project_segments(roads: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each segment's ``ids`` and integer coordinates, with the western endpoint first."""
    integer_coords = {
        axis: F.rint(F.col(axis) * UNITS_PER_DEGREE).cast("long")
        for axis in ("lat", "lon")
    }
    segments = attach_coordinates(
        deduplicate_edges(canonicalize_edges(explode_way_segments(roads))),
        positions.withColumns(integer_coords),
    )
    return segments.filter(
        f"abs(dst_lon - src_lon) <= {180 * UNITS_PER_DEGREE}"
    ).selectExpr(
        "struct(src, dst) AS ids",
        "least(src_lon, dst_lon) AS x1",
        "if(src_lon <= dst_lon, src_lat, dst_lat) AS y1",
        "greatest(src_lon, dst_lon) AS x2",
        "if(src_lon <= dst_lon, dst_lat, src_lat) AS y2",
    )


def _assign_tiles(
    shapes: DataFrame, tile_size: int, parent_size: int | None
) -> DataFrame:
    """Return one row per shape and tile it passes through, clipped to its parent tile if ``parent_size`` is set."""
    x1, y1, x2, y2 = map(F.col, _SHAPE_COLUMNS)

    def explode_tile_range(low: Column, high: Column, parent_key: str) -> Column:
        first = F.floor(low / tile_size)
        last = F.floor(high / tile_size)
        if parent_size:
            start = F.col(parent_key) * (parent_size // tile_size)
            first = F.greatest(first, start)
            last = F.least(last, start + parent_size // tile_size - 1)
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    def interpolate_y(x: Column, y_if_vertical: Column) -> Column:
        return F.when(x1 == x2, y_if_vertical).otherwise(
            y1 + (y2 - y1) * ((x - x1) / (x2 - x1))
        )

    column_spans = shapes.withColumn(
        "new_col", explode_tile_range(x1, x2, "col")
    ).withColumns(
        {
            "entry": interpolate_y(F.greatest(x1, F.col("new_col") * tile_size), y1),
            "exit": interpolate_y(F.least(x2, (F.col("new_col") + 1) * tile_size), y2),
        }
    )
    # Pad by one unit on each side to allow for rounding in the interpolated y values.
    tile_row = explode_tile_range(
        F.least("entry", "exit") - 1, F.greatest("entry", "exit") + 1, "row"
    )
    return column_spans.select(
        *_SHAPE_COLUMNS, F.col("new_col").alias("col"), tile_row.alias("row")
    )


def _find_candidate_tiles(tiled_shapes: DataFrame) -> DataFrame:
    """Count shapes per tile, skipping tiles where all share a western or eastern endpoint and so cannot cross."""
    west_key = F.expr("shiftleft(x1, 32) + y1")
    east_key = F.expr("shiftleft(x2, 32) + y2")
    endpoints_differ = (F.min(west_key) != F.max(west_key)) & (
        F.min(east_key) != F.max(east_key)
    )
    return (
        tiled_shapes.groupBy(*_TILE_KEYS)
        .agg(F.count("*").alias("count"), endpoints_differ.alias("apart"))
        .filter("apart")
    )


def _join_crossing_shapes(
    shapes: DataFrame,
    other_shapes: DataFrame,
    join_keys: list[str],
    pair_filter: Column,
) -> DataFrame:
    """Join shapes on ``join_keys`` and return the pairs that satisfy ``pair_filter`` and cross."""

    def on_opposite_sides(line_cols: list[str], point_cols: list[str]) -> Column:
        x1, y1, x2, y2 = map(F.col, line_cols)
        px, py, qx, qy = map(F.col, point_cols)
        # Compare the cross product terms rather than subtract them: each fits in 64 bits, but the difference may not.
        p_lhs = (x2 - x1) * (py - y1)
        p_rhs = (y2 - y1) * (px - x1)
        q_lhs = (x2 - x1) * (qy - y1)
        q_rhs = (y2 - y1) * (qx - x1)
        return ((p_lhs > p_rhs) & (q_lhs < q_rhs)) | ((p_lhs < p_rhs) & (q_lhs > q_rhs))

    pairs = shapes.join(
        other_shapes.select(*join_keys, *_SHAPE_COLUMNS).toDF(
            *join_keys, *_OTHER_SHAPE_COLUMNS
        ),
        join_keys,
    )
    return pairs.filter(
        pair_filter
        & on_opposite_sides(_SHAPE_COLUMNS, _OTHER_SHAPE_COLUMNS)
        & on_opposite_sides(_OTHER_SHAPE_COLUMNS, _SHAPE_COLUMNS)
    ).select(*_SHAPE_COLUMNS, *_OTHER_SHAPE_COLUMNS)


def _find_crossings_in_dense_tiles(shapes: DataFrame, block_size: int) -> DataFrame:
    """Find crossings in the smallest tiles, which remain dense only where many shapes share an endpoint.

    Shapes that share an endpoint cannot cross, so they are grouped into *fans* by their higher-degree endpoint.
    Each shape is compared only with higher-ranked fans (by degree, then endpoint), so the top fan is never replicated.
    Each fan is hashed into blocks of about ``block_size`` shapes to spread the work across tasks.
    """
    endpoints = shapes.select(
        *_TILE_KEYS,
        *_SHAPE_COLUMNS,
        F.explode(F.array(F.array("x1", "y1"), F.array("x2", "y2"))).alias("end"),
    )
    endpoint_degrees = skew_aware_join(
        endpoints, endpoints.groupBy(*_TILE_KEYS, "end").count(), [*_TILE_KEYS, "end"]
    )
    fan_shapes = endpoint_degrees.groupBy(*_TILE_KEYS, *_SHAPE_COLUMNS).agg(
        F.max(F.struct("count", "end")).alias("fan")
    )
    n_blocks = F.ceil(F.col("fan.count") / block_size)
    block_keys = [*_TILE_KEYS, "fan", "block"]
    fan_shapes = materialize(
        fan_shapes.withColumn("block", F.pmod(F.xxhash64(*_SHAPE_COLUMNS), n_blocks))
    )
    blocks = materialize(fan_shapes.select(block_keys).distinct())
    probe_shapes = skew_aware_join(
        fan_shapes,
        blocks.groupBy(*_TILE_KEYS).agg(F.max("fan").alias("busiest")),
        _TILE_KEYS,
    ).filter("fan < busiest")
    replicated_shapes = probe_shapes.select(
        *_TILE_KEYS, *_SHAPE_COLUMNS, F.col("fan").alias("own_fan")
    ).join(blocks, _TILE_KEYS)
    return _join_crossing_shapes(
        repartition_by_keys(replicated_shapes, *block_keys),
        fan_shapes,
        block_keys,
        F.col("own_fan") < F.col("fan"),
    )
