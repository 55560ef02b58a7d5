"""Helpers for comparing results regardless of row order, with a tolerance for floating-point sums."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hazegraph.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {
            name: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for name, v in row.items()
        }
        for row in table.to_pylist()
    ]


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples."""
    return sorted((tuple(row.values()) for row in to_records(result)), key=_sort_key)


def assert_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that `result` contains exactly the expected tuples, in any order."""
    actual = to_sorted_tuples(result)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_frames_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that `result` and `expected` have the same columns, types and rows."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_rows(actual, to_sorted_tuples(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
