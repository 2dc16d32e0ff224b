"""Helpers for order-insensitive result comparison and running reference SQL on input tables."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from deskflow.sources.tables import SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run ``statement`` in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples with UTC-aware timestamps, regardless of the session time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        c.cast(utc_type) if pa.types.is_timestamp(c.type) else c for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return type(actual) is type(expected) and actual == expected
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)


def assert_rows(
    actual: DataFrame, expected: Iterable[Sequence] | DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order, with a float tolerance for differences in summation order."""
    if isinstance(expected, (DataFrame, pa.Table)):
        expected = to_tuples(expected)
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (to_tuples(actual), expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that columns and rows match the result of ``statement`` on the tables in ``data_dir``."""
    expected = run_sql(data_dir, statement)
    assert actual.columns == expected.column_names, (
        actual.columns,
        expected.column_names,
    )
    assert_rows(actual, expected)
