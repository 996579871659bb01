"""Helpers for comparing results, ignoring row order and floating-point error."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickengine.schemas import TABLE_SCHEMAS
from tickengine.sources.tables import table_path


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with UTC timestamps, selecting only ``columns`` if given."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir``; return column names and sorted rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = conn.sql(sql)
        return list(result.columns), _sort_rows(result.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        collect_rows(data) if isinstance(data, DataFrame) else _sort_rows(data)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"{len(actual_rows)} rows for {len(expected_rows)}:\n{actual_row}\nfor\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result of ``sql``."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    normalized_rows = (tuple(map(_normalize_value, row)) for row in rows)
    return sorted(normalized_rows, key=_sort_key)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> list[tuple]:
    """Build a nulls-first sort key, rounding floats so numerical error does not affect order."""
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, tuple | list) and isinstance(other, tuple | list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
