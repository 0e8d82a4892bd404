"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from nearpass.session import run_concurrently
from nearpass.sources.tables import TABLES, table_path


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query against views of the standard tables."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(table_path(tables_dir, name))
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(conn.sql(sql))


def assert_matches_sql(
    spark: SparkSession,
    job: Callable[[SparkSession, str], DataFrame],
    sql: str,
    tables_dirs: Sequence[str],
    atol: float = 1e-9,
) -> None:
    """Assert that a job matches the reference SQL on each table directory, running concurrently to save time."""

    def check_dataset(tables_dir: str) -> None:
        try:
            assert_same_rows(job(spark, tables_dir), run_sql(sql, tables_dir), atol)
        except Exception as error:
            error.add_note(f"on the tables in {tables_dir}")
            raise

    run_concurrently(
        spark, [partial(check_dataset, tables_dir) for tables_dir in tables_dirs]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, atol: float = 1e-9
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null() == expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=2e-9,
                atol=atol,
                err_msg=name,
            )
        elif actual_col != expected_col:
            idx = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"{actual.slice(idx, 1).to_pylist()} instead of {expected.slice(idx, 1).to_pylist()}"
            )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    def normalise_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.timestamp("us"))
        return (
            pa.array(map(repr, column.to_pylist()), pa.string())
            if pa.types.is_list(column.type)
            else column
        )

    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = pa.table(
        [normalise_column(column) for column in table.columns], table.column_names
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in sort_fields])
    )
