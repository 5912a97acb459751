"""Helpers for comparing Spark results with DuckDB reference results."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweir.schemas import FEED_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for feed_name in FEED_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {feed_name} AS FROM '{data_dir}/{feed_name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def get_query_plan(df: DataFrame) -> str:
    """Return the logical and physical query plans, as Spark would print or log them."""
    return df._jdf.queryExecution().toString()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows in a deterministic order, with timezone-aware UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple):
        rounded_floats = [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]
        return [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ], rounded_floats

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows match in any order, allowing for floating-point error due to summation order."""
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
    actual_rows = rows_of(actual)
    expected_rows = (
        sort_rows(expected) if isinstance(expected, list) else rows_of(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-10) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other
