from pathlib import Path

import duckdb
import pytest


@pytest.fixture(scope="session")
def run_sql():
    """Run DuckDB SQL against the tables in a dataset directory."""

    def run_query(sql: str, dataset_dir: str):
        with duckdb.connect() as connection:
            for table_path in Path(dataset_dir).glob("*.parquet"):
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
            return connection.sql(sql).fetchall()

    return run_query
