"""Compare Spark results with DuckDB over the same Parquet tables."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query_arrow_table(data_dir: str | Path, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).arrow().read_all()


def query_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    return collect_sorted_rows(query_arrow_table(data_dir, sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    for got, wanted in zip(sort_rows(actual), sort_rows(expected)):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str | Path, sql: str
) -> int:
    """Assert that column names and rows match the DuckDB query result, and return the row count."""
    expected = query_arrow_table(data_dir, sql)
    assert result.schema.names == expected.column_names
    assert_same_rows(collect_sorted_rows(result), collect_sorted_rows(expected))
    return expected.num_rows


def _normalize_value(value: object) -> object:
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
