"""Helpers for checking Spark results using DuckDB as a test oracle."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from mailtally.schemas import TABLE_SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the DuckDB query's column names, types and rows, ignoring row order."""
    with connect(data_dir) as connection:
        result = connection.execute(sql)
        expected_schema = [(name, str(dtype)) for name, dtype, *_ in result.description]
        expected_rows = result.fetchall()
    assert [
        (name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes
    ] == expected_schema
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that both lists contain the same rows, ignoring order and comparing floats with a tolerance."""

    def get_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual, expected = (
        sorted(map(tuple, rows), key=get_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
