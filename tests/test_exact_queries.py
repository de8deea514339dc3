"""Every query with an exact result agrees with the DuckDB statement beside it."""

import importlib
from functools import partial

import pytest

from tests.support import (
    assert_matches_sql,
    data_dir,
    run_checks_concurrently,
    run_duckdb_query,
)
from thawline.queries.catalogue import QUERY_MODULES, discover_queries


def build_sql_checks(spark, module, folder):
    statements = vars(importlib.import_module(f"{module.__name__}_sql"))

    def check(query, statement):
        assert run_duckdb_query(
            folder, statement
        ), "the input does not exercise the query"
        assert_matches_sql(query(spark, folder), statement, folder)

    exact = {
        name: query
        for name, query in discover_queries(module).items()
        if name.upper() in statements
    }
    return {
        name: partial(check, query, statements[name.upper()])
        for name, query in exact.items()
    }


@pytest.fixture(
    params=QUERY_MODULES, ids=lambda module: module.__name__.rpartition(".")[2]
)
def module(request):
    return request.param


def test_on_odd_rows(spark, module, input_dir, subtests):
    run_checks_concurrently(subtests, build_sql_checks(spark, module, input_dir))


def test_on_shared_tables(spark, module, subtests):
    run_checks_concurrently(
        subtests, build_sql_checks(spark, module, data_dir("sf0.001"))
    )
