"""Helpers for comparing Spark results against equivalent DuckDB SQL queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartclock.schema import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and floating-point rounding."""
    assert_tables_equal(
        actual_df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same schema and rows, ignoring row order and floating-point rounding."""
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first, so that rounding differences can't change the row order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    order_by = ", ".join(f'"{field.name}"' for field in fields)
    return duckdb.connect().from_arrow(table).order(order_by).to_arrow_table()
