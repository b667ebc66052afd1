"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.sources.recording import RECORDED_COLUMNS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each recorded table."""
    connection = duckdb.connect(config={"threads": 2})
    connection.sql("SET TimeZone = 'UTC'")
    for name in RECORDED_COLUMNS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def fetch_sql_records(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    return connection.sql(sql).to_arrow_table().to_pylist()


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    assert_same_rows(list(zip(*columns, strict=True)), list(expected))


def assert_matches_sql(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the result has the same schema and rows as the SQL query, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connection.sql(sql).to_arrow_table()
    assert _normalize_schema(actual.schema) == _normalize_schema(expected.schema)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the lists are equal as multisets, allowing rounding error in sums of doubles."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _normalize_schema(fields) -> list:
    return [(field.name, _normalize_type(field.type)) for field in fields]


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_struct(data_type):
        return _normalize_schema(data_type)
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _row_sort_key(row) -> tuple[str, list[float]]:
    exact_values, float_values = [], []

    def visit(value) -> None:
        if isinstance(value, dict | list | tuple):
            exact_values.append(len(value))
            for child in value.values() if isinstance(value, dict) else value:
                visit(child)
        elif isinstance(value, float):
            exact_values.append(float)
            float_values.append(value)
        else:
            exact_values.append(
                value.astimezone(UTC) if isinstance(value, datetime) else value
            )

    visit(row)
    return repr(exact_values), float_values


def _values_match(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_match(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    both_floats = isinstance(left, float) and isinstance(right, float)
    return both_floats and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
