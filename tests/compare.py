"""Helpers for comparing Spark results with each other and with DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ticketloom.sources.tracker import SCHEMAS

_SCHEMA_LINES = (
    Path(__file__).with_name("query_shapes.txt").read_text().splitlines()[1:]
)
QUERY_SCHEMAS = {
    name: (key.split(", "), columns)
    for name, key, columns in (line.split(" | ") for line in _SCHEMA_LINES)
}


def run_sql(folder: str, query: str) -> pa.Table:
    """Run ``query`` in DuckDB against the tracker tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def _values(column: pa.ChunkedArray) -> list:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    ).to_pylist()


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    """Return a sort key that compares floats last, so floating-point error cannot reorder rows."""
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to timezone-naive UTC."""
    return list(zip(*map(_values, _table(result).columns)))


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-9)
    return type(found) is type(expected) and found == expected


def assert_rows_equal(found: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    found_rows = sorted(collect_rows(found), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(found_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(found_rows) == len(
        expected_rows
    ), f"found {len(found_rows)} rows, expected {len(expected_rows)}"


def assert_tables_equal(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, column order and rows, ignoring row order."""
    found, expected = _table(found), _table(expected)
    assert (
        found.column_names == expected.column_names
    ), f"found {found.column_names}, expected {expected.column_names}"
    assert_rows_equal(found, collect_rows(expected))


def validate_query_result(name: str, result: DataFrame) -> pa.Table:
    """Validate a built-in query's schema and key uniqueness, then return its result as an Arrow table."""
    key_columns, schema_ddl = QUERY_SCHEMAS[name]
    assert result.schema.simpleString() == StructType.fromDDL(schema_ddl).simpleString()
    table = result.toArrow()
    assert len(set(collect_rows(table.select(key_columns)))) == len(
        table
    ), f"the key of {name} is not unique"
    return table
