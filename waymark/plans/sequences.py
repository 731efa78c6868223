"""Per-key ordering operations that preserve parallelism on skewed keys."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.times import to_micros, time_bucket_index
from waymark.plans.joins import skew_aware_join


def get_latest_per_key(
    df: DataFrame, keys: list[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key, plus any ``extra_aggs``. Rows that tie on ``order_by`` must be duplicates.

    Using one aggregate per column allows partial aggregation before the shuffle and lets Spark prune unused columns.
    """
    latest_aggs = [
        F.max_by(col_name, order_by).alias(col_name)
        for col_name in df.columns
        if col_name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_aggs, *extra_aggs)


def add_next_value(
    df: DataFrame, key: str, sequence_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add ``value`` from the key's next row by ``sequence_col``, which must be a 32-bit integer unique per key.

    The upper 16 bits of the sequence number split each key into blocks, so no window partition exceeds 65,536 rows.
    """
    blocked_df = df.withColumns(
        {
            "_block": F.shiftright(sequence_col, 16),
            "_boxed": F.struct(value.alias("value")),
        }
    )
    block_starts_df = blocked_df.groupBy(key, "_block").agg(
        F.min_by("_boxed", sequence_col).alias("_first")
    )
    next_block_start = F.lead("_first").over(Window.partitionBy(key).orderBy("_block"))
    boundaries_df = block_starts_df.select(
        key, "_block", next_block_start.alias("_handover")
    ).dropna(subset="_handover")
    next_in_block = F.lead("_boxed").over(
        Window.partitionBy(key, "_block").orderBy(sequence_col)
    )
    return (
        blocked_df.withColumn("_next", next_in_block)
        .join(boundaries_df, [key, "_block"], "left")
        .select(*df.columns, F.coalesce("_next", "_handover").value.alias(output_col))
    )


def sessionize(
    events_df: DataFrame, key: str, timestamp_col: str, gap: timedelta
) -> DataFrame:
    """Add a per-key ``session`` index that increments after any period of inactivity longer than ``gap``.

    A time bucket as wide as the gap never contains two sessions, so events are pre-aggregated by bucket.
    The window then processes one row per key and bucket, regardless of how many events the key has.
    """
    bucketed_df = events_df.withColumn("_slot", time_bucket_index(timestamp_col, gap))
    event_micros = F.unix_micros(timestamp_col)
    bucket_bounds_df = bucketed_df.groupBy(key, "_slot").agg(
        F.min(event_micros).alias("first"), F.max(event_micros).alias("last")
    )
    bucket_window = Window.partitionBy(key).orderBy("_slot")
    sessions_df = bucket_bounds_df.withColumn(
        "pause", F.col("first") - F.lag("last").over(bucket_window)
    ).select(
        key,
        "_slot",
        F.count_if(F.col("pause") > to_micros(gap))
        .over(bucket_window)
        .alias("session"),
    )
    return skew_aware_join(bucketed_df, sessions_df, [key, "_slot"]).drop("_slot")
