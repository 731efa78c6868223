"""Substring search over lines of text stored in a ``value`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.arrays import rows

# Substrings to count when the caller does not specify any.
DEFAULT_SUBSTRINGS = ("a", "b")


def split_lines(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Split text on LF, CR or CRLF into one row per line, with its index ``pos`` and ``value``. Keep empty lines."""
    return df.select(
        "*", F.posexplode(F.split(text_col, r"\r\n|\r|\n")).alias("pos", "value")
    ).drop(text_col)


def filter_lines_containing(lines: DataFrame, substring: str) -> DataFrame:
    """Return the lines that contain the literal ``substring`` (case-sensitive)."""
    return lines.filter(F.col("value").contains(substring))


def count_lines_containing(
    lines: DataFrame, substrings: Sequence[str] = DEFAULT_SUBSTRINGS
) -> DataFrame:
    """Count matching lines (not occurrences) per substring in a single pass, as ``(needle, n_lines)``."""
    if not substrings:
        raise ValueError("give at least one needle")
    aliases = {substring: f"n_{i}" for i, substring in enumerate(substrings)}
    totals = lines.agg(
        *[
            F.count_if(F.col("value").contains(s)).alias(name)
            for s, name in aliases.items()
        ]
    )
    return totals.select(
        rows(*[{"needle": F.lit(s), "n_lines": name} for s, name in aliases.items()])
    )
