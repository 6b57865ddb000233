"""Helpers for comparing results with each other and with DuckDB."""

import contextlib
import datetime
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from quotemill.sources.schemas import TABLE_SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each market table in ``data_dir``."""
    conn = duckdb.connect()
    for table in TABLE_SCHEMAS:
        conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return conn


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, converting timestamps to naive UTC."""
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    ]
    return list(zip(*columns, strict=True))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    ordered=False,
):
    """Assert that the rows match, allowing for floating-point error caused by summation order."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or _close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str, ordered=False):
    """Assert that ``df`` has the same columns, types and rows as the result of a DuckDB query."""
    with connect_duckdb(data_dir) as conn:
        result = conn.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
            for sql_type in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types, strict=True))
        assert_rows_equal(df, result.fetchall(), ordered)


def _normalize_value(value):
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: Sequence) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
    ]
    return exact, rounded


def _close(ours, theirs) -> bool:
    if isinstance(ours, list | tuple) and isinstance(theirs, list | tuple):
        return len(ours) == len(theirs) and all(map(_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=2e-8) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
