"""Helpers for comparing Spark results with DuckDB query results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
        )
    return connection


def query(source_dir: str, sql: str) -> pa.Table:
    return pa.table(connect(source_dir).sql(sql))


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    assert_same_table(df.toArrow(), query(source_dir, sql))


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    columns_floats_last = sorted(
        actual.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sort_keys = [(column.name, "ascending") for column in columns_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in columns_floats_last:
        actual_values, expected_values = actual[column.name], expected[column.name]
        if pa.types.is_floating(column.type):
            assert actual_values.is_null().equals(
                expected_values.is_null()
            ), f"nulls differ in {column.name}"
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=1e-9,
                atol=1e-12,
                err_msg=column.name,
            )
        elif not actual_values.equals(expected_values):
            row_index = next(
                i
                for i, (a, b) in enumerate(zip(actual_values, expected_values))
                if a.as_py() != b.as_py()
            )
            rows = [
                table.slice(row_index, 1).to_pylist()[0] for table in (actual, expected)
            ]
            raise AssertionError(f"{column.name} differs:\n{rows[0]}\n{rows[1]}")
