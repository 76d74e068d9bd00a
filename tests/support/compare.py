"""Helpers for comparing Spark results with expected rows and DuckDB results."""

from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from cohortline.definitions import build_sql_definition
from cohortline.sources.schemas import INPUT_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each study table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def select(data_dir: str, statement: str, *definitions: str) -> list[tuple]:
    """Run a SQL statement against the input tables and named definitions and return its rows."""
    connection = connect(data_dir)
    for name in definitions:
        connection.sql(build_sql_definition(name)).create(name)
    return connection.sql(statement).fetchall()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        unexpected or missing
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"


def assert_matches_reference_sql(result_df: DataFrame, name: str, data_dir: str) -> int:
    """Assert that the columns, types and rows match a SQL definition, and return the row count."""
    actual = result_df.toArrow()
    expected = connect(data_dir).sql(build_sql_definition(name)).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )
    return actual.num_rows


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value
