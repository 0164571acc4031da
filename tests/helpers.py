"""Helpers for comparing results and inspecting query plans."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from backhaul.jobs import with_shared_views
from tests.tables import TABLES

# The reference SQL cannot reproduce wall-clock time or JSON formatting; other tests cover these.
IGNORED_COLUMNS = {"processing_timestamp", "payload"}


def to_multiset(rows: DataFrame | list[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples, optionally selecting only the given columns."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(statement))


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB against the input tables and shared views."""
    return _to_tuples(run_duckdb(data_dir, with_shared_views(query)))


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the column names, types and rows match the SQL result, ignoring row order."""
    actual = result.drop(*IGNORED_COLUMNS).toArrow()
    expected = run_duckdb(data_dir, statement)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        sorted(_to_tuples(t), key=_sort_key_ignoring_floats) for t in (actual, expected)
    )
    assert list(map(_sort_key_ignoring_floats, actual_rows)) == list(
        map(_sort_key_ignoring_floats, expected_rows)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for a, b in zip(actual_row, expected_row):
            assert not isinstance(b, float) or abs(a - b) <= 1e-9 * max(1, abs(b)), (
                actual_row,
                expected_row,
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key_ignoring_floats(row: tuple) -> str:
    return repr([0.0 if isinstance(value, float) else value for value in row])
