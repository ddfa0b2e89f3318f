"""Helpers for comparing Spark results with DuckDB or plain Python results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlake.sqltext import with_shared_views


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in an in-process DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def select(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run ``sql`` with the shared views available and return its rows as tuples."""
    return to_tuples(run_sql(data_dir, with_shared_views(sql)))


def to_arrow_table(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to Arrow with timezone-naive UTC timestamps, to match DuckDB."""
    table = df.toArrow()
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = to_arrow_table(result) if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual = to_tuples(actual) if isinstance(actual, DataFrame) else actual
    expected = to_tuples(expected) if isinstance(expected, DataFrame) else expected
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql``."""
    actual = to_arrow_table(df)
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_rows_equal(to_tuples(actual), to_tuples(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _row_sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point error can't reorder keyed rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    float_values = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (True, 0.0) if math.isnan(value) else (False, value) for value in float_values
    ]
