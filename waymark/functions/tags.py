"""Tag lookups on an element's parallel ``tag_keys`` and ``tag_vals`` arrays.

Tags are stored as arrays rather than maps because keys may be duplicated or null. String comparisons are exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_tag(key: str) -> Column:
    """Return whether the key is present, regardless of its value. Never null."""
    return F.coalesce(F.array_contains("tag_keys", key), F.lit(False))


def first_tag(key: str) -> Column:
    """Return the value of the first tag with this key, or null if the key is absent."""
    return F.get("tag_vals", (F.array_position("tag_keys", key) - 1).cast("int"))


def first_tag_is(key: str, value: str) -> Column:
    """Return whether the first tag with this key has the given value. Never null."""
    return first_tag(key).eqNullSafe(value)


def tag_entries() -> Column:
    """Return the tags as an array of ``struct(tag_key, tag_value)``."""
    return F.arrays_zip("tag_keys", "tag_vals").cast(
        "array<struct<tag_key:string,tag_value:string>>"
    )


def any_tag_is(key: str, value: str) -> Column:
    """Return whether any tag has this key and value. Never null."""
    entry = F.struct(F.lit(key).alias("tag_key"), F.lit(value).alias("tag_value"))
    return F.coalesce(F.array_contains(tag_entries(), entry), F.lit(False))
