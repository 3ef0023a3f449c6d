"""Helpers for order-insensitive comparison of query results."""

import math
from pathlib import Path

import duckdb

from touchline.plans import sql
from touchline.schemas import INPUT_TABLES


def records(rows) -> list[dict]:
    return rows if isinstance(rows, list) else rows.toArrow().to_pylist()


def index_by_key(rows, *key) -> dict:
    keyed_rows = [(tuple(row[column] for column in key), row) for row in records(rows)]
    assert len(keyed_rows) == len(dict(keyed_rows)), f"{key} is not a key"
    return {
        key_values if len(key) > 1 else key_values[0]: row
        for key_values, row in keyed_rows
    }


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match on the expected columns, ignoring order. A tolerance of 0 compares doubles exactly."""
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = list(expected[0]) if expected else []
    sort_columns = [
        column
        for column in columns
        if not any(isinstance(row[column], float) for row in expected)
    ]

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: [
                (row[column] is None, str(row[column])) for column in sort_columns
            ],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for column in columns:
            assert _values_match(
                actual_row[column], expected_row[column], tolerance
            ), f"{column}: {actual_row} instead of {expected_row}"


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=0, abs_tol=tolerance)
    return actual == expected


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table that exists."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_name in INPUT_TABLES:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def run_named_query(data_dir, query_name) -> list[dict]:
    """Run one of the library's named DuckDB queries and return its rows."""
    return (
        connect_duckdb(data_dir)
        .sql(sql.statement(query_name))
        .to_arrow_table()
        .to_pylist()
    )
