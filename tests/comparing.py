"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return True, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return True, float(f"{value:.7e}")
    return (False, 0) if value is None else (True, value)


def _row_key(row) -> tuple:
    """Build a sort key with exact-valued columns first, so floating-point error cannot reorder rows that have a key."""
    return repr(
        [value for value in row if isinstance(value, (int, str, date))]
    ), _sort_key(tuple(row))


def is_close(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, tolerating floating-point differences due to summation order."""
    actual, expected = (
        rows.collect() if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_key), sorted(expected, key=_row_key)
    ):
        assert is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected_columns, expected = run_duckdb(sql, data_dir)
    assert result.columns == expected_columns
    assert_same_rows(result, expected)
