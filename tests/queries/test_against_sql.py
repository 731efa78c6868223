"""Check that each query with reference SQL returns the same result as DuckDB."""

import duckdb
import pytest

from tests.support.compare import assert_rows_equal, collect_rows
from waymark.queries.catalog import all_queries, get_reference_sql
from waymark.sources.dataset import SCHEMAS

WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        yield connection


@pytest.mark.parametrize(
    "name", [pytest.param(name, marks=pytest.mark.query(name)) for name in WITH_SQL]
)
def test_query_matches_reference_sql(result, database, name):
    expected = database.sql(get_reference_sql(WITH_SQL[name])).to_arrow_table()

    assert [(field.name, field.type.id) for field in result.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_rows_equal(result, collect_rows(expected))
