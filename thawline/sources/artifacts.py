"""Storage for a job's output artifacts: named tables, exports and small JSON records."""

import json
import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thawline.session import run_concurrently, configure
from thawline.sources import files

log = logging.getLogger(__name__)


class ArtifactStore:
    """Reads and writes artifacts in a single directory. Existing artifacts are never overwritten."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named artifact."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(name))
        return self.read(name, df.schema)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the reloaded DataFrames, keyed by name."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        """Read a Parquet table."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as JSON Lines, including null fields, and return a DataFrame backed by the written files."""
        df.write.json(self.path(name), ignoreNullFields=False)
        return self.read_json(name, df.schema)

    def read_json(self, name: str, schema: str | StructType) -> DataFrame:
        """Read a JSON Lines table, failing on malformed records."""
        return self.spark.read.schema(schema).json(self.path(name), mode="FAILFAST")

    def write_report(self, name: str, df: DataFrame) -> None:
        """Write a small summary table as a single CSV file, sorted by all columns."""
        df.repartition(1).sortWithinPartitions(df.columns).write.csv(
            self.path(name), header=True
        )

    def write_record(self, name: str, record: Mapping[str, Any]) -> None:
        """Log a record of settings or summary metrics and write it to `<name>.json`."""
        log.info("%s: %s", self.path(name), record)
        files.write_text(
            self.spark, self.path(f"{name}.json"), json.dumps(record, indent=2) + "\n"
        )

    def has_record(self, name: str) -> bool:
        """Return whether the named JSON record exists."""
        return files.exists(self.spark, self.path(f"{name}.json"))

    def read_record(self, name: str) -> dict[str, Any]:
        """Read a JSON record written by `write_record`."""
        return json.loads(files.read_text(self.spark, self.path(f"{name}.json")))
