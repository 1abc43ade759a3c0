"""Order-independent result comparison, exact except for a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tastetrail.sources.catalog import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the directory's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_sql(data_dir: Path | str, sql: str) -> list[tuple]:
    return connect(data_dir).execute(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that the result has the same column names, column types and rows as the DuckDB query."""
    cursor = connect(data_dir).execute(sql)
    assert result.dtypes == [
        (name, _spark_type(str(dtype))) for name, dtype, *_ in cursor.description
    ]
    assert_same_rows(result, cursor.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    return SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, tuple | list):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
