"""Helpers for comparing Spark results with the DuckDB reference SQL, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tapemart.definitions import definition

INPUT_TABLES = ("finwire", "price_lines", "daily_market", "status_type", "industry")


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table of an archive."""
    connection = duckdb.connect(config={"threads": 2})
    for table in INPUT_TABLES:
        path = Path(folder, f"{table}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
    return connection


def query_reference_sql(
    folder: str, name: str, query: str = "SELECT * FROM result"
) -> list[tuple]:
    """Run ``query`` against the named reference SQL, which is exposed as the CTE ``result``."""
    with connect_duckdb(folder) as connection:
        return connection.sql(f"WITH result AS ({definition(name)}) {query}").fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        float(f"{value:.7e}") for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Float tolerance allows for summation order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_reference_sql(
    actual: DataFrame, folder: str, name: str, allow_empty: bool = False
) -> None:
    """Assert that a result has the same columns and rows as the named reference SQL run on the archive."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(definition(name))
        assert (
            actual.columns == expected.columns
        ), f"got columns {actual.columns}, expected {expected.columns}"
        expected_rows = expected.fetchall()
    assert expected_rows or allow_empty, "the archive gives this query nothing to show"
    assert_same_rows(actual, expected_rows)
