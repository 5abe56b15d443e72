"""Helpers for comparing Spark results with DuckDB results or inline expected rows."""

import math
import tomllib
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Rows = DataFrame | pa.Table | Iterable[Sequence]


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def rows_of(result: Rows) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps normalized to naive UTC."""
    rows = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted((tuple(map(_plain, row)) for row in rows), key=_sort_key)


def assert_rows_equal(result: Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, allowing a small floating-point tolerance."""
    actual = rows_of(result)
    expected = rows_of(expected)
    for row, wanted in zip(actual, expected):
        assert len(row) == len(wanted) and all(
            map(_values_match, row, wanted)
        ), f"{row} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, folder: str | Path, sql: str
) -> None:
    """Assert that column names and rows match the result of `sql` on the tables in `folder`."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert result.schema.names == expected.schema.names
    assert_rows_equal(result, expected)


def assert_declared_schema(query_name: str, schema: StructType) -> None:
    """The names and types that `schemas.toml` declares for the query."""
    schemas = tomllib.loads(
        Path(__file__).with_name("schemas.toml").read_text(encoding="utf-8")
    )
    assert (
        schema.simpleString() == StructType.fromDDL(schemas[query_name]).simpleString()
    )


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list:
    def to_sortable(value):
        if isinstance(value, int | float | Decimal):
            return float(f"{value:.9g}") if isinstance(value, float) else value
        return repr(value) if isinstance(value, list | dict) else value

    return [(value is None, to_sortable(value)) for value in row]


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and wanted is not None:
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
