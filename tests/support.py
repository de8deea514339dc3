"""Shared test helpers."""

import math
import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame

from thawline.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}


def data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor such as 'sf0.01'. Skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of shared tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@cache
def database(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached in-memory DuckDB connection with a view for each input table in `input_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_duckdb_query(input_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `input_dir` and return its rows."""
    return database(str(input_dir)).cursor().sql(query).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_row_sort_key
    )


def collect_factor_matrix(factors_df: DataFrame) -> tuple[list, np.ndarray]:
    """Return a factor table's IDs in ascending order and a matrix with the corresponding vectors as rows."""
    rows = collect_sorted_rows(factors_df, factors_df.columns[0], "vec")
    return [key for key, _ in rows], np.array([vector for _, vector in rows])


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: list[tuple], tolerance: float = 2e-9
) -> None:
    """Assert that the rows are equal, ignoring row order and comparing floats within `tolerance`."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_row_sort_key)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, sorted(expected, key=_row_sort_key)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, input_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the result of a DuckDB query."""
    relation = database(str(input_dir)).cursor().sql(query)
    assert df.dtypes == [
        (name, _to_spark_type(str(dtype)))
        for name, dtype in zip(relation.columns, relation.types)
    ]
    assert_rows_equal(df, relation.fetchall())


def run_checks_concurrently(
    subtests: pytest.Subtests, checks: Mapping[str, Callable[[], None]]
) -> None:
    """Run independent checks as subtests, using a thread pool because they spend most of their time waiting."""
    with ThreadPoolExecutor(6) as pool:
        for name, future in {
            name: pool.submit(check) for name, check in checks.items()
        }.items():
            with subtests.test(name):
                future.result()


def _to_spark_type(duckdb_type: str) -> str:
    return (
        f"array<{_to_spark_type(duckdb_type[:-2])}>"
        if duckdb_type.endswith("[]")
        else _SPARK_TYPES[duckdb_type]
    )


def _row_sort_key(row: tuple) -> list:
    return [
        (value is not None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
