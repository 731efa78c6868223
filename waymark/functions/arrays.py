"""Column expressions for ordered arrays, such as a way's refs or a route's vertices."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_length(values: str) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))


def array_tail(values: Column | str) -> Column:
    """Return the array without its first element."""
    return F.slice(values, 2, F.array_size(values))


def consecutive_id_pairs(ids: str) -> Column:
    """Pair each id with the next one as ``struct(src, dst)``. The last pair has a null ``dst``."""
    return F.arrays_zip(ids, array_tail(ids)).cast("array<struct<src:long,dst:long>>")


def rows(*row_specs: dict[str, Column | str]) -> Column:
    """Explode each input row into one output row per mapping of column name to value."""

    def to_struct(fields: dict[str, Column | str]) -> Column:
        return F.struct(
            *[
                (F.col(v) if isinstance(v, str) else v).alias(name)
                for name, v in fields.items()
            ]
        )

    return F.inline(F.array(*map(to_struct, row_specs)))
