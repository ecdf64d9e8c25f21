"""Helpers for comparing Spark results with DuckDB or pure Python results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as db:
        db.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            db.read_parquet(str(files)).create_view(path.stem)
        return db.sql(sql).to_arrow_table()


def _to_naive_utc(table: pa.Table) -> pa.Table:
    def normalize_field(field: pa.Field) -> pa.Field:
        is_timestamp = pa.types.is_timestamp(field.type)
        return pa.field(field.name, pa.timestamp("us") if is_timestamp else field.type)

    return table.cast(pa.schema(map(normalize_field, table.schema)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    table = _to_naive_utc(result.toArrow() if isinstance(result, DataFrame) else result)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    # Compare floats last so that rounding errors cannot reorder otherwise distinct rows.
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        is_match = all(
            _is_close(*pair, tolerance) for pair in zip(row, expected_row, strict=True)
        )
        assert is_match, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same column names, types and rows."""
    left, right = (
        _to_naive_utc(result.toArrow() if isinstance(result, DataFrame) else result)
        for result in (actual, expected)
    )
    assert (
        left.schema == right.schema
    ), f"found\n{left.schema}\nexpected\n{right.schema}"
    assert_rows_equal(left, collect_rows(right))
