"""Road geometry: points, lengths and sections between junctions.

Groups and windows here are keyed by road. Each road is a single input row, so it always fits in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.arrays import rows
from waymark.functions.geo import distance_between, grid_cell, haversine_m
from waymark.functions.tags import first_tag
from waymark.operators.nodes import attach_coordinates
from waymark.operators.ways import ROAD_KEY, explode_way_refs
from waymark.plans.workspace import materialize

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_road_points(roads: DataFrame, positions: DataFrame) -> DataFrame:
    """Return one row per ref with ``seq``, ``id``, nullable position columns and the distance ``step_m`` to the next ref.

    ``step_m`` is null unless both refs have a position. A road without refs produces one row with a null ``seq``.
    """
    refs = roads.select("*", F.posexplode_outer("refs").alias("seq", "id")).drop("refs")
    way_window = Window.partitionBy("way_id").orderBy("seq")
    step_length = haversine_m(
        F.col("lat"), F.col("lon"), F.col("next_lat"), F.col("next_lon")
    )
    next_coords = {
        f"next_{axis}": F.lead(axis).over(way_window) for axis in ("lat", "lon")
    }
    return (
        refs.join(positions, "id", "left")
        .withColumns(next_coords)
        .withColumn("step_m", step_length)
        .drop(*next_coords)
    )


def build_road_lines(roads: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each road's ordered ``points``, point counts, length and bounding box.

    Refs without a position are omitted from ``points``, and the gaps they leave do not count towards the length.
    """
    point = F.when(F.col("lat").isNotNull(), F.struct("seq", "id", "lat", "lon"))
    bbox_aggs = [
        agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
        for axis in ("lat", "lon")
        for agg_fn in (F.min, F.max)
    ]
    return (
        build_road_points(roads.select("way_id", "refs"), positions)
        .groupBy("way_id")
        .agg(
            F.count("lat").cast("int").alias("n_points"),
            (F.count("seq") - F.count("lat")).cast("int").alias("n_missing"),
            _sum_or_zero("step_m").alias("length_m"),
            *bbox_aggs,
            F.sort_array(F.collect_list(point)).alias("points"),
        )
    )


def split_roads_at_junctions(roads: DataFrame, positions: DataFrame) -> DataFrame:
    """Split each road at junctions into ``(way_id, piece, src, dst, n_segments, length_m, oneway)`` rows.

    A junction is a road endpoint or a node referenced more than once. Roads with a null ref are excluded.
    """
    valid_roads = roads.filter((F.size("refs") >= 2) & ~F.exists("refs", F.isnull))
    valid_roads = materialize(valid_roads.select("way_id", "oneway", "refs"))
    node_usage = (
        explode_way_refs(valid_roads)
        .groupBy("id")
        .agg((F.count("*") > 1).alias("shared"))
    )
    way_window = Window.partitionBy("way_id").orderBy("seq")
    points = build_road_points(
        valid_roads, node_usage.join(positions, "id", "left")
    ).withColumns(
        {
            "piece": F.count_if(F.col("shared") & (F.col("seq") > 0))
            .over(way_window)
            .cast("int"),
            "next_id": F.lead("id").over(way_window),
        }
    )
    return (
        points.dropna(subset="next_id")
        .groupBy("way_id", "piece")
        .agg(
            F.min_by("id", "seq").alias("src"),
            F.max_by("next_id", "seq").alias("dst"),
            F.count("*").cast("int").alias("n_segments"),
            F.when(F.count("step_m") == F.count("*"), F.sum("step_m")).alias(
                "length_m"
            ),
            F.max("oneway").alias("oneway"),
        )
    )


def length_by_class(roads: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the road count, total length and one-way length for each ``highway`` class."""
    is_first_row = F.coalesce("seq", F.lit(0)) == 0
    return (
        _build_points_with_class(roads, positions)
        .groupBy("highway")
        .agg(
            F.count_if(is_first_row).alias("n_ways"),
            _sum_or_zero("step_m").alias("length_m"),
            _sum_or_zero(F.when(F.col("oneway"), F.col("step_m"))).alias("oneway_m"),
        )
    )


def segment_quantiles(
    roads: DataFrame, positions: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return ``n_segments`` and approximate segment length percentiles ``p<percentile>_m`` per ``highway`` class."""
    approx_quantiles = F.percentile_approx(
        "step_m", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    segments = _build_points_with_class(roads, positions).dropna(subset="step_m")
    summary = segments.groupBy("highway").agg(
        F.count("*").alias("n_segments"), approx_quantiles.alias("found")
    )
    percentile_cols = [
        F.col("found")[i].alias(f"p{percentile}_m")
        for i, percentile in enumerate(percentiles)
    ]
    return summary.select("highway", "n_segments", *percentile_cols)


def road_density(
    links: DataFrame, positions: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Return vertex, junction and dead-end counts and road length for each grid cell.

    Half of each link's length is attributed to each of its endpoints.
    """
    link_lengths = attach_coordinates(links, positions, how="left").withColumn(
        "half_m", distance_between() / 2
    )
    endpoints = link_lengths.select(
        rows(
            *[
                {"id": end, "lat": f"{end}_lat", "lon": f"{end}_lon"}
                for end in ("src", "dst")
            ]
        ),
        "half_m",
    )
    vertices = (
        endpoints.dropna(subset="lat")
        .groupBy("id", *grid_cell("cell", cells_per_degree))
        .agg(F.count("*").alias("n_links"), F.sum("half_m").alias("length_m"))
    )
    return vertices.groupBy("cell_row", "cell_col").agg(
        F.count("*").alias("n_vertices"),
        F.count_if(F.col("n_links") >= 3).alias("n_junctions"),
        F.count_if(F.col("n_links") == 1).alias("n_dead_ends"),
        _sum_or_zero("length_m").alias("length_m"),
    )


def _build_points_with_class(roads: DataFrame, positions: DataFrame) -> DataFrame:
    road_class = F.coalesce(first_tag(ROAD_KEY), F.lit("")).alias("highway")
    return build_road_points(
        roads.select("way_id", road_class, "oneway", "refs"), positions
    )


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0.0))
