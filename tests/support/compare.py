"""Helpers for comparing results with DuckDB, ignoring row order and floating-point rounding."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamp columns cast to timezone-aware UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return sorted(zip(*[column.to_pylist() for column in columns]), key=_sort_key)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that two results have the same rows in any order, within a relative float tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame has the same schema and rows as the result of a DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    has_floats = "float" in result_df.schema.simpleString()
    assert_same_rows(
        to_sorted_rows(actual), to_sorted_rows(expected), 1e-6 if has_floats else 1e-9
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    relation = duckdb.from_arrow(table)
    return [(name, str(dtype)) for name, dtype in zip(relation.columns, relation.types)]


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, tuple(_sort_key(element) for element in value)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.6g}"))
    return (0,) if value is None else (1, value)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    if isinstance(actual, str) and isinstance(expected, str):
        is_json = actual.startswith('{"') and expected.startswith('{"')
        return is_json and _is_close(
            json.loads(actual), json.loads(expected), tolerance
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _is_close(sorted(actual.items()), sorted(expected.items()), tolerance)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    return False
