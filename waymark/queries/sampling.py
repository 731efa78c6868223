"""Deterministic sample points and ids for the rows of the ``orders`` table."""

from pyspark.sql import DataFrame, SparkSession

from waymark.operators.sampling import (
    flag_in_circle,
    hit_ratio,
    generate_ids_for_rows,
    add_uniform_points,
)
from waymark.sources.dataset import Dataset


def keyed_sample_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive a uniformly distributed point from each row's key and flag whether it lies in the unit circle."""
    return flag_in_circle(
        add_uniform_points(Dataset(spark, sf_dir).table("orders").toDF("id"), "id")
    )


KEYED_SAMPLE_POINTS_SQL = """
SELECT o_orderkey AS id,
       ('0x' || md5('42:x:' || o_orderkey)[:8])::BIGINT / 4294967296 * 2 - 1 AS x,
       ('0x' || md5('42:y:' || o_orderkey)[:8])::BIGINT / 4294967296 * 2 - 1 AS y,
       x * x + y * y < 1 AS hit
FROM orders"""


def sample_hit_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate pi as four times the fraction of sample points inside the unit circle."""
    return hit_ratio(keyed_sample_points(spark, sf_dir))


SAMPLE_HIT_RATIO_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (hit) AS hits, 4 * hits / nullif(n, 0) AS estimate
FROM ({KEYED_SAMPLE_POINTS_SQL})"""


def sample_id_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate consecutive sample ids for the row count, rounded up to a whole number of slices."""
    return generate_ids_for_rows(Dataset(spark, sf_dir).table("orders"))


SAMPLE_ID_RANGE_SQL = """
SELECT id, id // 100000 AS slice_no
FROM (SELECT unnest(range(greatest(1, (count(*) + 99999) // 100000) * 100000)) AS id FROM orders)"""
