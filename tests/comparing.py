"""Helpers for comparing Spark results with DuckDB and polling for streaming results."""

import math
import time
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.building import INPUT_TABLES
from tillstream.plans.expected import build_expected_sql, with_shared_views

_DUCKDB_TO_SPARK_TYPE = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table.name)
    return connection


def run_query(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared views, and return its rows."""
    return connect(data_dir).sql(with_shared_views(query)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to naive UTC datetimes."""

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(to_naive_utc, row)) for row in df.collect()]


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert multiset equality, tolerating floating-point error caused by summation order."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [None if isinstance(value, float) else value for value in row]
        return repr(non_floats), [
            (type(v) is float, v if type(v) is float else 0.0) for v in row
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-10)
        return left == right

    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for got, want in zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key)):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, job, data_dir: str) -> int:
    """Assert that the schema and rows match ``job``'s reference SQL and return the row count."""
    expected = connect(data_dir).sql(build_expected_sql(job))
    spark_types = [
        _DUCKDB_TO_SPARK_TYPE[str(duckdb_type)] for duckdb_type in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, spark_types))
    expected_rows = expected.fetchall()
    assert_same_rows(result_df, expected_rows)
    return len(expected_rows)


def wait_until(condition, timeout_seconds: float = 60) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)
