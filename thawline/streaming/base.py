"""Base class for streaming jobs: checkpointing, the output store and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thawline.sources.artifacts import ArtifactStore
from thawline.sources.scratch import materialize, temporary_tables
from thawline.sources.store import KeyedStore


class StreamJob(ABC):
    """Incrementally updates the tables in `<folder>/tables`, checkpointing to `<folder>/checkpoint`.

    A micro-batch's rows are committed atomically with its batch ID. Spark replays an interrupted batch
    after a restart, and a batch that was already committed is skipped, which gives exactly-once
    results no matter when the job stops.
    """

    keys: ClassVar[Mapping[str, Sequence[str]]]

    # Retain superseded layers for this many micro-batches so that readers can finish. None retains all layers.
    keep_versions: ClassVar[int | None] = 100

    def __init__(self, spark: SparkSession, folder: str) -> None:
        output = ArtifactStore(spark, folder)
        tables_path = output.path("tables")
        self._checkpoint = output.path("checkpoint")
        self.store = KeyedStore(
            spark, tables_path, self.keys, keep_versions=self.keep_versions
        )
        self._spark = spark

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query on `source`, triggered every `interval` (such as '1 minute') or once for all available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.changes(source).writeStream.foreachBatch(self.commit_batch)
        return (
            writer.outputMode("update")
            .trigger(**trigger)
            .option("checkpointLocation", self._checkpoint)
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the `result`."""
        self.start(source).awaitTermination()
        return self.result()

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch to the store, unless it was already committed."""
        last_batch_id = self.store.last_batch()
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"{self._checkpoint} is behind the stored tables; start again in a new folder"
            )
        if batch_id == last_batch_id:
            # Write to the noop sink, because the state store advances only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_tables():
            self.store.commit(upsert=self.upserts(batch_df), batch=batch_id)

    @abstractmethod
    def changes(self, source: DataFrame) -> DataFrame:
        """Build the streaming plan, which emits the rows that each micro-batch inserts or updates."""

    @abstractmethod
    def upserts(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return the rows to upsert into each table for the keys affected by a micro-batch of `changes`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the store."""

    def _hold(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch and read it back in the job's own session, where AQE adapts to size and skew."""
        return materialize(batch_df, reader=self._spark)
