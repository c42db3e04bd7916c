"""Helpers for comparing DataFrames with other DataFrames, Python rows and DuckDB query results."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from orderlens.sources.tables import INPUT_TABLES, table_path

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_columns(df: DataFrame) -> dict[str, list]:
    """Collect values by column, converting decimals to strings so that their scale is compared too."""
    rows = [
        [str(value) if isinstance(value, Decimal) else value for value in row]
        for row in df.collect()
    ]
    return {name: [row[index] for row in rows] for index, name in enumerate(df.columns)}


def collect_column(df: DataFrame, name: str) -> list:
    """Return a single column's values from ``collect_columns``."""
    return collect_columns(df)[name]


def _sort_key(row: tuple) -> tuple:
    return tuple(repr(v) for v in row if not isinstance(v, float)), tuple(
        v for v in row if isinstance(v, float)
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(table_path(data_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``query`` in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPE_NAMES.get(name, name)
            for name in (str(dtype).lower() for dtype in expected.types)
        ]
        expected_columns = list(zip(expected.columns, types, strict=True))
        assert df.dtypes == expected_columns, f"{df.dtypes} != {expected_columns}"
        assert_same_rows(df, expected.fetchall())
