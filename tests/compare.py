"""Helpers for comparing results from Spark, DuckDB and plain Python."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from railtally.sources.schemas import SCHEMAS

Result = DataFrame | pa.Table


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each railway table in ``data_dir``."""
    connection = duckdb.connect()
    for name, schema in SCHEMAS.items():
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "**/*.parquet" if path.is_dir() else path
            columns = ", ".join(schema.names)
            connection.execute(f"CREATE VIEW {name} AS SELECT {columns} FROM '{files}'")
    return connection


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, since floats vary with rounding and are never keys."""
    return sorted(
        rows,
        key=lambda row: [(v is None, repr(v)) for v in row if type(v) is not float],
    )


def _as_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: Result) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return list(zip(*[column.to_pylist() for column in _as_arrow(result).columns]))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows(
    actual: Result | Iterable[tuple], expected: Result | Iterable[tuple]
) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        _sort_rows(collect_rows(result) if isinstance(result, Result) else result)
        for result in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (name, pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype)
        for name, dtype in zip(table.schema.names, table.schema.types)
    ]


def assert_matches_sql(result: Result, sql: str, data_dir: str | Path) -> None:
    """Assert that a result has the same column names, types and rows as a DuckDB query."""
    with connect(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    actual = _as_arrow(result)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} is not {_get_column_types(expected)}"
    assert_rows(actual, expected)
