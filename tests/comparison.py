"""Helpers for comparing tables regardless of row order, with DuckDB as the reference engine."""

import math

import duckdb
import pyarrow as pa

from deedbook.schemas import TABLES


def connect_duckdb(data_dir: str, *extra_tables: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection and register the tables in ``data_dir`` as views."""
    connection = duckdb.connect()
    for name in (*TABLES, *extra_tables):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    return str(data_type).removeprefix("large_")


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort by non-float columns first so that rounding errors do not change the row order."""
    float_mask = [pa.types.is_floating(data_type) for data_type in table.schema.types]

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        floats = [
            -math.inf if v is None else v
            for v, is_float in zip(row, float_mask)
            if is_float
        ]
        return non_floats, floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, within a float tolerance."""
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} of {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
