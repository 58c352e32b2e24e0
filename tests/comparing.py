"""Helpers for comparing a Spark DataFrame with a DuckDB query result or with expected rows."""

import math
from pathlib import Path

import duckdb

from scoreloom import sql

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def query_definition(data_dir, name):
    """Run the named SQL definition and return the result as a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql.build_statement(name)).df()


def assert_matches_sql(df, data_dir, statement):
    """Assert that ``df`` has the same column names, column types and rows as the SQL result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        expected_types = [
            _SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(df, expected.fetchall())


def assert_rows_equal(df, expected):
    """Assert that the rows match in any order, including duplicates, within a float tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    # Scores are round numbers, so offset them from rounding boundaries to keep the order consistent.
    return exact_values, [
        round(value + math.pi, 6) for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
