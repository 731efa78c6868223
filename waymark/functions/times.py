"""UTC time buckets that do not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the number of ``width`` intervals from the epoch to the timestamp, rounded down."""
    epoch_micros = F.unix_micros(timestamp)
    width_micros = F.lit(to_micros(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate the timestamp to the start of its bucket of size ``width``."""
    return F.timestamp_micros(time_bucket_index(timestamp, width) * to_micros(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(
        time_bucket_index(timestamp, timedelta(days=1)).cast("int")
    )
