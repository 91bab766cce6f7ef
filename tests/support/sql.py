"""Run reference SQL against a snapshot in DuckDB and compare Spark's results with it."""

import duckdb
import pyarrow as pa
import pytest

from celltally.definitions import with_shared_ctes
from celltally.sources.snapshot import TABLES
from tests.support.rows import collect_tuples


def _run(snapshot_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table in TABLES:
            connection.read_parquet(f"{snapshot_dir}/{table}.parquet").create_view(
                table
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(snapshot_dir: str, sql: str) -> list[tuple]:
    """Run a query and return its rows. The query may reference the library's shared CTEs."""
    return collect_tuples(_run(snapshot_dir, with_shared_ctes(sql)))


def assert_matches(result: pa.Table, snapshot_dir: str, sql: str) -> None:
    """Assert that `result` is non-empty and has the same columns and rows as the query.

    Floats are compared with a small relative tolerance.
    """
    expected = _run(snapshot_dir, sql)
    assert result.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(collect_tuples(table), key=_exact_values) for table in (result, expected)
    )
    assert expected_rows, "the snapshot gives this query nothing to find"
    assert actual_rows == [tuple(map(_with_tolerance, row)) for row in expected_rows]


def _exact_values(row: tuple) -> list[tuple]:
    return [
        () if value is None or isinstance(value, float) else (value,) for value in row
    ]


def _with_tolerance(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
