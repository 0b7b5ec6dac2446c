"""Helpers for order-insensitive result comparison and for querying shop tables with DuckDB."""

import math

import duckdb
from pyspark.sql import DataFrame

from orderlake.queries.folder import TABLE_NAMES


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql).to_arrow_table()


def collect_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    if isinstance(result, DataFrame):
        return [tuple(row) for row in result.collect()]
    if hasattr(result, "to_pydict"):
        return list(zip(*result.to_pydict().values()))
    return [tuple(row) for row in result]


def _sort_key(row):
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [round(value, 4) for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both results contain the same rows, including duplicates, in any order.

    Floats are compared with a relative tolerance of 1e-9 and an absolute tolerance of `tolerance`.
    """
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
