"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from tallylake.schemas import SOURCE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, using Spark type names, and its rows."""
    # DuckDB's range windows are intermittently off by one row when run with multiple threads.
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(
    result: DataFrame,
    sql: str,
    data_dir: str,
    approx_column: str | None = None,
    rows: list[Row] | None = None,
) -> None:
    """Assert that `result` has the same schema and rows as the reference query.

    `approx_column`, if given, must be the last column and has a tolerance of 2 plus 5%. Pass `rows`
    if the result has already been collected.
    """
    expected_dtypes, expected = run_sql(sql, data_dir)
    assert result.dtypes == expected_dtypes
    rows = result.collect() if rows is None else rows
    if approx_column is None:
        assert_same_rows(rows, expected)
        return
    assert result.columns[-1] == approx_column
    assert_same_rows([row[:-1] for row in rows], [row[:-1] for row in expected])
    exact_values = {row[:-1]: row[-1] for row in expected}
    for row in rows:
        assert (
            abs(row[-1] - exact_values[row[:-1]]) <= 2 + 0.05 * exact_values[row[:-1]]
        ), row


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once `df` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(row: tuple) -> list:
    exact_first = sorted(
        row, key=lambda value: value is None or isinstance(value, float)
    )
    return [
        (type(value).__name__, 0 if value is None else value) for value in exact_first
    ] + [("nulls", [value is None for value in row])]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
