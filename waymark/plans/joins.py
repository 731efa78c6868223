"""Join helpers that preserve parallelism on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_aware_join(
    df: DataFrame, aggregated_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with a DataFrame that was just aggregated by the same, possibly skewed, join keys.

    Adaptive query execution (AQE) splits skewed partitions only if both sides come directly from a shuffle,
    which an aggregate does not. Rebalancing adds that shuffle and also gives AQE the aggregate's actual size.
    """
    return df.join(aggregated_df.hint("rebalance"), keys, how)


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Return the rows with a matching key in ``right_df``, whose keys are deduplicated before the shuffle."""
    return _join_distinct_keys(left_df, right_df, keys, "left_semi")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Return the rows with no matching key in ``right_df``, whose keys are deduplicated before the shuffle."""
    return _join_distinct_keys(left_df, right_df, keys, "left_anti")


def _join_distinct_keys(
    left_df: DataFrame, right_df: DataFrame, keys: str | Sequence[str], how: str
) -> DataFrame:
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    return left_df.join(right_df.select(join_keys).distinct(), join_keys, how).select(
        left_df.columns
    )
