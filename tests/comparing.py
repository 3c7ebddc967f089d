"""Assertions that compare results with each other or with DuckDB, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from roadpulse.schema import TABLE_SCHEMAS

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as tuples, converting timestamps to naive UTC datetimes."""
    columns = [
        map(_normalize_value, column.to_pylist()) for column in df.toArrow().columns
    ]
    return list(zip(*columns, strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that both inputs contain the same multiset of rows, within float tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b) for a, b in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` matches the schema and rows of ``sql`` in DuckDB; return the row count."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        expected = connection.sql(sql)
        actual_types = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        expected_types = list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert actual_types == expected_types, f"{actual_types} != {expected_types}"
        expected_rows = expected.fetchall()
    assert_same_rows(df, expected_rows)
    return len(expected_rows)


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
