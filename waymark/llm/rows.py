"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct, so the added working columns cannot collide with them."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the rows nested by :func:`wrap_rows` and add result columns, replacing any with the same name."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(f"`{name}`", column)
    return df.select(row.alias("row")).select("row.*")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that sorts by id, nulls first, and distinguishes texts that share an id."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
