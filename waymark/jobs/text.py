"""Batch job that counts the lines of text files containing given substrings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waymark.operators.lines import DEFAULT_SUBSTRINGS, count_lines_containing


def line_count_job(
    spark: SparkSession, path: str, substrings: Sequence[str] = DEFAULT_SUBSTRINGS
) -> DataFrame:
    """Return ``(needle, n_lines)`` for each substring, scanning the text file or directory once."""
    return count_lines_containing(spark.read.text(str(path)), substrings)
