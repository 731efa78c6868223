"""Helpers for creating small DataFrames and comparing results regardless of row order."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers in each test."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> list[str]:
    exact_values = [repr(value) for value in row if isinstance(value, (int, str, list))]
    timestamps = [
        str(value.timestamp()) for value in row if hasattr(value, "timestamp")
    ]
    return (
        exact_values
        + timestamps
        + [f"{value + 0.0:.5e}" for value in row if isinstance(value, float)]
    )


def _approx_equal(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def assert_rows_equal(result, expected) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = sorted(
        result if isinstance(result, list) else collect_rows(result), key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(_approx_equal, a, b))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)
