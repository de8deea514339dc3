"""Intermediate tables in the cluster's shared checkpoint directory.

A table written there survives executor loss, truncates the lineage, and gives the planner accurate size statistics.
Only these tables are ever deleted, and only by the loop or scope that wrote them.
"""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from thawline.session import run_concurrently, with_settings
from thawline.sources.files import resolve_path

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_folder_lock = threading.Lock()
_scoped_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("block_tables")


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may do without a checkpoint folder; it then gets a temporary one, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _scratch_folder_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or _get_local_temp_folder())
    return f"{(configured_dir or sc.getCheckpointDir()).rstrip('/')}/thawline-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame,
    *,
    partition_by: str | None = None,
    reader: SparkSession | None = None,
) -> DataFrame:
    """Materialize a DataFrame as Parquet, for results that are read repeatedly or one partition at a time.

    The table is read back in the `reader` session if given, otherwise in the DataFrame's own session.
    """
    path = _new_table_path(frame.sparkSession)
    (frame.hint("rebalance", partition_by) if partition_by else frame).write.parquet(
        path, partitionBy=partition_by
    )
    return (reader or frame.sparkSession).read.schema(frame.schema).parquet(path)


def materialize_with_partitioning(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning and sort order for later joins and aggregations.

    Spark does not know an adaptive plan's output partitioning, so AQE is disabled: materialize skewed joins first.
    """
    spark = frame.sparkSession
    get_scratch_root(spark)
    checkpointed_df = rebind_to_session(
        frame, with_settings(spark, {"spark.sql.adaptive.enabled": "false"})
    ).checkpoint()
    _scoped_tables.get([]).append(
        (spark, checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get())
    )
    return rebind_to_session(checkpointed_df, spark)


def rebind_to_session(df: DataFrame, reader: SparkSession) -> DataFrame:
    """Rebind a DataFrame to another session of the same application, so that session's settings apply to it."""
    view_name = f"table_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return reader.table(
            f"{reader.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        reader.catalog.dropGlobalTempView(view_name)


def with_shuffle_cleanup(frame: DataFrame) -> DataFrame:
    """Rebind a DataFrame to a session that deletes shuffle files as soon as each downstream write completes."""
    return rebind_to_session(
        frame, with_settings(frame.sparkSession, _SHUFFLE_CLEANUP_SETTINGS)
    )


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the intermediate tables of a block or decorated job on exit. Its results must not depend on them."""
    token = _scoped_tables.set(written_tables := [])
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for spark, path in written_tables:
            _delete_table(spark, path)


def frees_unread_tables(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to delete the intermediate tables it writes, except those that its result reads."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_tables = _scoped_tables.get([])
        with temporary_tables():
            result = operator(*args, **kwargs)
            written_tables = _scoped_tables.get()
            input_path_parts = (
                {part for file in result.inputFiles() for part in file.split("/")}
                if written_tables
                else set()
            )
            for table in [
                table
                for table in written_tables
                if table[1].rpartition("/")[2] in input_path_parts
            ]:
                written_tables.remove(table)
                outer_tables.append(table)
        return result

    return wrapper


class LoopState:
    """Materialized state that a loop rewrites on every iteration. Only the latest `depth` tables are retained.

    Spark keeps shuffle files until the driver runs garbage collection, so they accumulate across iterations.
    With `frees_shuffles`, an iteration's shuffle files are deleted as soon as its table is written.
    """

    def __init__(
        self, spark: SparkSession, depth: int = 1, *, frees_shuffles: bool = False
    ) -> None:
        self._spark, self._depth = spark, depth
        self._writer = (
            with_settings(spark, _SHUFFLE_CLEANUP_SETTINGS) if frees_shuffles else None
        )
        self._written: list[str] = []

    def replace(self, frame: DataFrame) -> DataFrame:
        """Write `frame`, which may read the retained tables, and return the materialized result."""
        path = _new_table_path(self._spark)
        (
            frame if self._writer is None else rebind_to_session(frame, self._writer)
        ).write.parquet(path)
        self._written.append(path)
        if len(self._written) > self._depth:
            _delete_table(self._spark, self._written.pop(0))
        return self._spark.read.schema(frame.schema).parquet(path)


class LoopTable:
    """A table replaced on every iteration. `frame` always reads the current version, so plans on it are reusable."""

    def __init__(self, first: DataFrame) -> None:
        self._spark = first.sparkSession
        self._view = f"table_{uuid.uuid4().hex}"
        self._folder = _new_table_path(self._spark)
        self._version = 0
        first.write.parquet(f"{self._folder}/0")
        self.frame = self._spark.read.schema(first.schema).parquet(
            self._folder, recursiveFileLookup=True
        )
        self.frame.createTempView(self._view)

    def replace(
        self, next_df: DataFrame, concurrent_action: Callable[[], None] = lambda: None
    ) -> None:
        """Write the next version while `concurrent_action` runs. Both may read the current version."""
        run_concurrently(
            self._spark,
            partial(next_df.write.parquet, f"{self._folder}/{self._version + 1}"),
            concurrent_action,
        )
        _delete_table(self._spark, f"{self._folder}/{self._version}")
        self._version += 1
        self._spark.catalog.refreshTable(self._view)


class LoopQueue:
    """Queued rows, partitioned by the iteration number in column `by`. No earlier iteration reads or rewrites them."""

    def __init__(self, first: DataFrame, by: str) -> None:
        self._spark = first.sparkSession
        self._by = by
        self._schema = first.drop(by).schema
        self._folder = _new_table_path(self._spark)
        self.add(first)

    def add(self, df: DataFrame) -> None:
        """Append rows, which may be derived from those of an earlier iteration."""
        df.write.parquet(self._folder, mode="append", partitionBy=self._by)

    def due(self, iteration: int) -> DataFrame:
        """Read the partition for `iteration`, which must have at least one row."""
        return self._spark.read.schema(self._schema).parquet(
            f"{self._folder}/{self._by}={iteration:d}"
        )

    def finish(self, iteration: int) -> None:
        """Delete the partition for `iteration`."""
        _delete_table(self._spark, f"{self._folder}/{self._by}={iteration:d}")


def _get_local_temp_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="thawline-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def _new_table_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "table")
    _scoped_tables.get([]).append((spark, path))
    return path


def _delete_table(spark: SparkSession, table_path: str) -> None:
    fs, hadoop_path = resolve_path(spark, table_path)
    fs.delete(hadoop_path, True)
