"""Mutable tables, stored as numbered Parquet versions.

Each change is written to a new directory and is committed only once its manifest exists. An interrupted job
therefore leaves the previous version readable, and nothing is overwritten. Concurrent writers are not supported.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from thawline.operators.joins import join_by_key, split_by_bloom_filter
from thawline.session import run_concurrently
from thawline.sources import files
from thawline.sources.artifacts import ArtifactStore

MANIFEST = "manifest"

# Bloom-filter a base layer that exceeds its delta layers by this many bytes, so that few of its rows are shuffled.
_SIFTED_BYTES = 8 << 20


class Versions:
    """The numbered versions of one result, whether committed or not."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._root = ArtifactStore(spark, folder)
        names = files.list_directory(spark, self._root.folder)
        self._highest = max(
            (int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)), default=0
        )

    def latest(self) -> ArtifactStore | None:
        """Return the latest committed version, if any."""
        newest_first = map(self._version, range(self._unused_number() - 1, 0, -1))
        return next(
            (version for version in newest_first if version.has_record(MANIFEST)), None
        )

    def begin(self) -> ArtifactStore:
        """Return an empty store for the next version."""
        return self._version(self._unused_number())

    @staticmethod
    def finish(version: ArtifactStore, manifest: Mapping[str, Any]) -> None:
        """Commit a fully written version by writing its manifest."""
        version.write_record(MANIFEST, manifest)

    def _unused_number(self) -> int:
        """Probe for the next unused version number. Avoids listing, since a stream adds a version per micro-batch."""
        while files.exists(self._root.spark, self._version(self._highest + 1).folder):
            self._highest += 1
        return self._highest + 1

    def _version(self, number: int) -> ArtifactStore:
        return ArtifactStore(self._root.spark, self._root.path(f"v{number:06d}"))


class KeyedStore:
    """A set of keyed tables that are committed together atomically.

    An upsert writes only the new rows, as a delta layer that is merged on read. All rows for a key come from
    the newest layer containing that key, so a key may map to one row or to many. Beyond `max_layers`,
    layers of similar size are compacted into one, which rarely rewrites the large base layer.

    A row matching its table's predicate in `deleted` is a tombstone for its key. With `keep_versions`,
    layers written by this instance are deleted once none of the latest `keep_versions` versions references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Mapping[str, Sequence[str]],
        max_layers: int = 8,
        *,
        deleted: Mapping[str, str] | None = None,
        keep_versions: int | None = None,
    ) -> None:
        self._root = ArtifactStore(spark, folder)
        self._versions = Versions(spark, folder)
        self._keys = {name: list(key_columns) for name, key_columns in keys.items()}
        self._max_layers = max_layers
        self._deleted = dict(deleted or {})
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("at least the latest version must be kept")
        self._keep_versions = keep_versions
        # Maps each layer written by this instance to the number of commits since it was last referenced.
        self._own_layers: dict[str, int] = {}

    def has(self, name: str) -> bool:
        """Return whether the table has ever been committed."""
        return name in self._tables()

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table as of the latest commit. Later commits do not affect it."""
        tables = self._tables()
        if name not in tables:
            raise FileNotFoundError(
                f"no table '{name}' was committed in {self._root.folder}"
            )
        return self._live(
            name, self._overlay(name, tables[name]["schema"], tables[name]["layers"])
        )

    def commit(
        self,
        *,
        replace: Mapping[str, DataFrame] | None = None,
        upsert: Mapping[str, DataFrame] | None = None,
        batch: int | None = None,
    ) -> None:
        """Atomically replace some tables and upsert into others, recording the streaming `batch` ID if given."""
        tables = self._tables()
        version = self._versions.begin()
        writes = {}
        for name, rows in (replace or {}).items():
            writes[name] = partial(self._add_layer, version, name, rows, [])
        for name, rows in (upsert or {}).items():
            existing_layers = tables[name]["layers"] if name in tables else []
            writes[name] = partial(
                self._add_layer, version, name, rows, existing_layers
            )
        tables.update(zip(writes, run_concurrently(self._root.spark, *writes.values())))
        self._versions.finish(version, {"tables": tables, "batch": batch})
        if self._keep_versions:
            self._remove_superseded(tables)

    def last_batch(self) -> int | None:
        """Return the `batch` ID of the latest commit, if any."""
        return self._manifest().get("batch")

    def _tables(self) -> dict[str, dict]:
        tables = self._manifest().get("tables", {})
        for name in tables.keys() & self._keys.keys():
            if tables[name].get("totals"):
                raise ValueError(
                    f"'{name}' in {self._root.folder} holds partial totals; start again in a new folder"
                )
        return tables

    def _manifest(self) -> dict[str, Any]:
        latest = self._versions.latest()
        return latest.read_record(MANIFEST) if latest else {}

    def _add_layer(
        self, version: ArtifactStore, name: str, rows: DataFrame, layers: list[dict]
    ) -> dict:
        schema = rows.schema.toDDL()
        layers = [*layers, self._write_layer(version, name, rows)]
        if len(layers) > self._max_layers:
            start_index = _first_layer_to_compact([layer["bytes"] for layer in layers])
            compacted_df = self._overlay(name, schema, layers[start_index:])
            compacted_df = (
                compacted_df if start_index else self._live(name, compacted_df)
            )
            layers[start_index:] = [
                self._write_layer(version, f"{name}-folded", compacted_df)
            ]
        return {"schema": schema, "layers": layers}

    def _write_layer(self, version: ArtifactStore, name: str, rows: DataFrame) -> dict:
        path = version.path(name)
        rows.write.parquet(path)
        if self._keep_versions:
            self._own_layers[path] = 0
        return {
            "path": path.removeprefix(self._root.path("")),
            "bytes": files.size(version.spark, path),
        }

    def _remove_superseded(self, tables: dict[str, dict]) -> None:
        referenced_paths = {
            self._root.path(layer["path"])
            for table in tables.values()
            for layer in table["layers"]
        }
        for path, commits_since_use in list(self._own_layers.items()):
            self._own_layers[path] = (
                0 if path in referenced_paths else commits_since_use + 1
            )
            if self._own_layers[path] >= self._keep_versions:
                fs, hadoop_path = files.resolve_path(self._root.spark, path)
                fs.delete(hadoop_path, True)
                del self._own_layers[path]

    def _live(self, name: str, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(~expr(self._deleted[name])) if name in self._deleted else rows
        )

    def _overlay(self, name: str, schema: str, layers: list[dict]) -> DataFrame:
        key_columns = self._keys[name]
        base, *deltas = (self._root.read(layer["path"], schema) for layer in layers)
        if not deltas:
            return base
        changes = reduce(
            DataFrame.union,
            (delta.withColumn("_layer", lit(i)) for i, delta in enumerate(deltas)),
        )
        latest_layer_per_key = changes.groupBy(key_columns).agg(
            F.max("_layer").alias("_layer")
        )
        if len(deltas) > 1:
            changes = join_by_key(
                changes, latest_layer_per_key, [*key_columns, "_layer"], "semi"
            )
        changes = changes.drop("_layer")
        if (
            layers[0]["bytes"] - sum(layer["bytes"] for layer in layers[1:])
            > _SIFTED_BYTES
        ):
            base, unchanged_df = split_by_bloom_filter(
                base, reduce(DataFrame.union, deltas), key_columns
            )
            changes = changes.unionByName(unchanged_df)
        return (
            join_by_key(base, latest_layer_per_key, key_columns, "anti")
            .unionByName(changes)
            .select(base.columns)
        )


def _first_layer_to_compact(sizes: list[int]) -> int:
    """Return the index of the oldest layer no larger than all later ones combined, or else the second to last."""
    candidates = (i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :]))
    return next(candidates, len(sizes) - 2)
