"""Repartitioning, union and row-numbering helpers that avoid single-partition bottlenecks."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.plans.workspace import materialize, is_local_mode

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# An aggregation uses about 100 bytes per key, so a task with this many keys stays under 100 MB.
KEYS_PER_TASK = 1 << 19


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or the default parallelism if it is unset in local mode."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partitions needed to group by a nearly unique key in bounded memory. Triggers a count."""
    return max(
        get_shuffle_partitions(df.sparkSession), ceil(df.count() / KEYS_PER_TASK)
    )


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that multiplies the row count.

    Adaptive query execution sizes a stage by its input bytes and would give such a step too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


@contextmanager
def pinned(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``df`` partitioned and sorted by the join key and cached, so repeated joins do not reshuffle it.

    Caching preserves lineage, so partitions on a lost executor are recomputed.
    """
    cached_df = repartition_by_keys(df, key).sortWithinPartitions(key).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def add_row_numbers_by_run(
    df: DataFrame, run_cols: list[str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers in the current row order, without shuffling the rows.

    Rows with the same ``run_cols`` values form a run and must be contiguous within one partition. Runs are
    ordered by those columns, which are then dropped. The unpartitioned window sees only one summary row per run.
    """
    indexed_df = materialize(df.withColumn(output_col, F.monotonically_increasing_id()))
    run_stats_df = indexed_df.groupBy(*run_cols).agg(
        F.min(output_col).alias("first"), F.count("*").alias("size")
    )
    preceding_row_count = F.sum("size").over(Window.orderBy(*run_cols)) - F.col("size")
    offsets_df = materialize(
        run_stats_df.select(
            *run_cols, (preceding_row_count - F.col("first")).alias("_shift")
        )
    )
    return (
        indexed_df.join(offsets_df, run_cols)
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop("_shift", *run_cols)
    )


def add_global_row_numbers(
    df: DataFrame, order_by: list[Column | str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers in global ``order_by`` order, using a range-partitioned sort."""
    return add_row_numbers_by_run(
        df.orderBy(*order_by).withColumn("_range", F.spark_partition_id()),
        ["_range"],
        output_col,
    )
