"""Strict number parsing and string formatting for id arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number formats for request lines and map attributes. A cast alone would also accept spaces, NaN or "1d".
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Delimiter between the ids of a formatted route.
ROUTE_SEPARATOR = " -> "


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire string. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse a string as a signed 64-bit integer, returning null if it is invalid or out of range."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a string as a double, returning null if it is not a decimal number."""
    return F.when(is_full_match(text, DECIMAL_PATTERN), text.try_cast("double"))


def join_values(values: Column, separator: str = " ") -> Column:
    """Join an array into a string, rendering null elements as ``null``. A null array returns null."""
    return F.array_join(values.cast("array<string>"), separator, "null")


def format_route(path_col: str = "path") -> Column:
    """Format an array column of ids as ``a -> b -> c``."""
    return join_values(F.col(path_col), ROUTE_SEPARATOR)
