"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, folder: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted with nulls last."""
    rows = zip(*(column.to_pylist() for column in _to_arrow(table).columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"{_column_types(actual_table)} != {_column_types(expected_table)}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        sorted_rows(actual_table), sorted_rows(expected_table)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, str(column.type)) for column in table.schema]


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        value = float(f"{value:.9g}")
    return (value is None, value)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
