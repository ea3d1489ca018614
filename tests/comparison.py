"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from seismolake.sources.tables import TABLE_SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row} ({len(actual_rows)} / {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def _column_types(table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table) -> list[tuple]:
    def to_naive_utc(value):
        return (
            value.replace(tzinfo=None) - value.utcoffset()
            if _is_tz_aware(value)
            else value
        )

    def sort_key(row: tuple) -> list:
        return [
            (False, 0) if value is None else (True, _round_float(value))
            for value in row
        ]

    return sorted(
        zip(*(map(to_naive_utc, column.to_pylist()) for column in table.columns)),
        key=sort_key,
    )


def _is_tz_aware(value) -> bool:
    return isinstance(value, datetime) and value.tzinfo is not None


def _round_float(value):
    return float(f"{value:.9g}") if isinstance(value, float) else value


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
