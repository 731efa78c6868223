"""Reproducible random points and Monte Carlo estimates from their hit ratio."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.plans.layout import get_shuffle_partitions

IDS_PER_SLICE = 100_000
DEFAULT_SEED = 42


def range_source(
    spark: SparkSession, slices: int, per_slice: int = IDS_PER_SLICE
) -> DataFrame:
    """Generate the ids ``0 .. slices * per_slice - 1``, each with its ``slice_no``."""
    ids = spark.range(
        0,
        slices * per_slice,
        numPartitions=max(1, min(slices, get_shuffle_partitions(spark))),
    )
    return ids.withColumn("slice_no", F.call_function("div", "id", F.lit(per_slice)))


def generate_ids_for_rows(df: DataFrame, per_slice: int = IDS_PER_SLICE) -> DataFrame:
    """Generate as many ids as ``df`` has rows, rounded up to whole slices (at least one slice)."""
    return range_source(df.sparkSession, max(1, -(-df.count() // per_slice)), per_slice)


def hashed_uniform(salt: str, *keys: str) -> Column:
    """Hash the salt and key columns to a uniform value in ``[0, 1)``. Much cheaper than :func:`add_uniform_points`."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *keys), 11) / float(2**53)


def _hash_to_coordinate(key: str, seed: int, axis: str) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:{axis}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(2**32) * 2 - 1


def add_uniform_points(
    df: DataFrame, key: str | None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``x`` and ``y`` columns, uniformly distributed in ``[-1, 1)``.

    Values are hashed from the seed and key, so they are unaffected by partitioning and task retries.
    If ``key`` is ``None``, they come from ``F.rand`` and are reproducible only with the same partitioning and row order.
    """
    if key is None:
        # Spark adds the partition index to the seed, so the two axes need widely separated seeds.
        return df.withColumns(
            {"x": F.rand(seed) * 2 - 1, "y": F.rand(seed + 2**32) * 2 - 1}
        )
    return df.withColumns(
        {axis: _hash_to_coordinate(key, seed, axis) for axis in ("x", "y")}
    )


def flag_in_circle(points: DataFrame, radius: float = 1.0) -> DataFrame:
    """Add a ``hit`` flag for points strictly inside the circle."""
    x, y = F.col("x"), F.col("y")
    return points.withColumn("hit", x * x + y * y < radius * radius)


def hit_ratio(
    points: DataFrame,
    flag_col: str = "hit",
    scale: float = 4.0,
    group_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Return ``(n, hits, estimate)``, where ``estimate`` is ``scale * hits / n``, or null if there are no rows."""
    counts = points.groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.count_if(flag_col).alias("hits")
    )
    return counts.withColumn(
        "estimate", F.try_divide(float(scale) * F.col("hits"), F.col("n"))
    )
