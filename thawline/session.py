"""SparkSession configuration for the jobs, and a helper to run independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

SQL_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Apply per-group top-k limits before the shuffle, even when k exceeds the default threshold of 1,000.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    # Streaming state holds every edit id, so it must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply `SQL_SETTINGS` without overriding values already set on the session."""
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("thawline").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=dict(settings or {})).getOrCreate())


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the modifiable config to a new session and apply `settings`, leaving the original session unchanged."""
    new_session = spark.newSession()
    inherited_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited_settings, **settings}.items():
        new_session.conf.set(key, value)
    return new_session


def get_max_tasks(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, for stages with a fixed per-task overhead."""
    return max(
        4 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
