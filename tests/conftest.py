"""Shared pytest fixtures for the Spark session and input data."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import encyclopedia
from thawline.session import get_session
from thawline.sources.tables import SCHEMAS, create_local_dataframe

TEST_SCHEMAS = SCHEMAS | {
    "cells": "user_id long, doc_id long, edits long",
    "matrix": "row_id long, col_id long, value double",
    "user_vectors": "user_id long, vec array<double>",
    "log": "user_id long, doc_id long, user_name string",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--inputs",
        help="run the query tests on this folder of tables instead of the built ones",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny queries, so planning and compilation dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, list], DataFrame]:
    """Return a factory that builds a DataFrame from a schema (DDL string or `TEST_SCHEMAS` key) and rows."""
    return lambda schema, rows: create_local_dataframe(
        spark, rows, TEST_SCHEMAS.get(schema, schema)
    )


@pytest.fixture(scope="session")
def lines(table: Callable) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame of raw lines for a single input file."""
    schema = "line_id long, file_name string, raw_line string"
    return lambda *texts: table(
        schema, [(line_id, "delivery.tsv", text) for line_id, text in enumerate(texts)]
    )


@pytest.fixture(scope="session")
def built_inputs(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the synthetic `encyclopedia` tables to a temporary directory and return its path."""
    folder = tmp_path_factory.mktemp("inputs")
    for name, rows in encyclopedia.tables().items():
        encyclopedia.write(folder / f"{name}.parquet", name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def input_dir(request: pytest.FixtureRequest) -> str:
    """Return the input directory for the query tests."""
    return request.config.getoption("--inputs") or request.getfixturevalue(
        "built_inputs"
    )


@pytest.fixture
def spark_settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
