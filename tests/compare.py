"""Test helpers for comparing results with each other and with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyspark.plans import sql
from tallyspark.sources.schemas import SCHEMAS


def create_duckdb_connection(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a small relative tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query_name: str, folder: Path | str) -> None:
    expected = create_duckdb_connection(folder).execute(sql.build_statement(query_name))
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def run_selected(request, run: Callable[[str], None]) -> dict[str, Future]:
    """Call `run(name)` for each selected test using the requesting fixture and wait for completion.

    A single query on small tables does not saturate the cores, so several run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run, name) for name in names}


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
