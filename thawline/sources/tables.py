"""The input tables and their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thawline.session import configure
from thawline.sources import files

SCHEMAS = {
    "revisions": (
        "rev_id long, doc_id long, rev_ts timestamp_ntz, user_id long, user_name string, edit_note string"
    ),
    "articles": "doc_id long, ns int, title string",
    "bot_names": "user_name string",
    "term_counts": "doc_id long, term_id long, n long",
    "concept_terms": "concept_id long, term_id long, n long",
    "concept_docs": "concept_id long, doc_id long",
    "vocabulary": "term_id long, spare int, term string",
    "doc_vectors": "doc_id long, vec array<double>",
    "page_views": "snapshot_id long, fetched_at timestamp_ntz, payload string",
    "id_lists": "list_name string, user_id long, doc_id long",
    "replies": "reply_id long, user_id long, question int, rating int, replied_at timestamp_ntz",
    "dump_lines": "line_id long, feed string, file_name string, raw_line string",
    "documents": "doc_id long, text string",
}


class Inputs:
    """Reads input tables from a directory that stores each as `<name>.parquet`, either a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self._path(name))

    def spread(self, name: str) -> DataFrame:
        """Read the table for expensive per-row work, repartitioning it if it has fewer files than there are cores."""
        df = self[name]
        parallelism = self.spark.sparkContext.defaultParallelism
        return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df

    def stream(self, name: str, max_batch_bytes: int = 1 << 30) -> DataFrame:
        """Read the table as a file stream, with at most `max_batch_bytes` per micro-batch.

        Stateful operators cannot split a hot key, so this limit also bounds the task that processes it.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # A file stream accepts a single file only if its path is a glob pattern.
        return reader.parquet(self._path(f"{{{name}}}"))

    def id_list(self, list_name: str, column: str) -> DataFrame:
        """Return the entries of a manually maintained ID list."""
        return self["id_lists"].where(col("list_name") == list_name).select(column)

    def feed(self, feed_name: str) -> DataFrame:
        """Return the raw lines of the given feed."""
        return self["dump_lines"].where(col("feed") == feed_name).drop("feed")

    def fingerprint(self, *names: str) -> dict[str, str]:
        """Map each table's path to a digest of its file listing, for detecting stale stored results."""
        return {
            self._path(name): files.listing_digest(self.spark, self._path(name))
            for name in names
        }

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. It has a known size and can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
