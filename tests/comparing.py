"""Helpers for comparing a DataFrame with a DuckDB query result or with a test's expected rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.sources.feeds import RAW_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table in ``data_dir``."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            conn.sql(f"CREATE VIEW {table} AS FROM '{path}'")
    return conn


def run_duckdb_query(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a query in DuckDB and return the result with timestamps in UTC."""
    with connect(data_dir) as conn:
        return conn.sql(sql).to_arrow_table().to_pandas()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only ``columns``. Timestamps are in UTC."""
    rows = to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=_nulls_first_key)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB result. Only floats may differ, by rounding error."""
    with connect(data_dir) as conn:
        assert_tables_equal(df.toArrow(), conn.sql(sql).to_arrow_table())


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"columns {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in actual.column_names if name not in exact_cols]

    actual_rows, expected_rows = (
        Counter(to_tuples(table.select(exact_cols))) for table in (actual, expected)
    )
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"
    if float_cols:
        actual_rows, expected_rows = (
            sorted(
                to_tuples(table.select(exact_cols + float_cols)), key=_nulls_first_key
            )
            for table in (actual, expected)
        )
        for row, expected_row in zip(actual_rows, expected_rows):
            assert all(
                map(_is_close, row[len(exact_cols) :], expected_row[len(exact_cols) :])
            ), f"{row}, expected {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def _nulls_first_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _is_close(one: float | None, other: float | None) -> bool:
    if one is None or other is None:
        return one is other
    return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
