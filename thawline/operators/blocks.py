"""Block-partitioned sparse matrix for repeated multiplication with DataFrames of vectors.

Cells are hash-partitioned into blocks by `key` and materialized once. A routing table maps each `partner`
(a cell's index on the other axis) to the blocks that reference it. Each pass sends a partner's vector once to
each of those blocks, regardless of how many cells it has there. The cells are not shuffled again.

When passes alternate between rows and columns, the matrix is stored in both orientations and each key is
co-located with its routes. A pass then needs no join and shuffles only the vectors. These are packed into
batches, so Spark sorts and serializes one value per thousand vectors.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from thawline.functions.arrow import (
    coalesce_batches,
    unpack_vectors,
    run_starts,
    get_string_buffers,
    to_matrix,
    to_vectors,
)
from thawline.functions.vectors import vector_sum
from thawline.functions.workers import freeze_loaded_objects
from thawline.operators.joins import join_by_key
from thawline.session import run_concurrently, get_max_tasks
from thawline.sources.scratch import materialize_with_partitioning, materialize

# Fewer blocks mean fewer copies of each vector to shuffle. Block size is limited by vector bytes and cell count.
_BLOCK_BYTES = 160_000_000
_BLOCK_CELLS = 2_500_000
_CELL_BATCH_SIZE = 4_096
_PARCELLED_AT_ONCE = 30_000
_PARCEL_VECTORS = 1_000
_BLOCK_KEYS = ("task", "block")


class Block(NamedTuple):
    """A matrix block in CSR layout, where the cells of `keys[i]` span `bounds[i]` to `bounds[i + 1]`.

    `whole[i]` is true if the block holds all cells of that key. Cell `j` has the value `values[j]` and the
    partner vector `vectors[slots[j]]`. Blocks of a `Side` also list the `targets` of each key.
    """

    keys: pa.Array
    whole: np.ndarray
    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    targets: pa.Array | None = None

    def by_size(
        self, key_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Batch the given keys by cell count, yielding key indices and a matrix of cell indices with a row per key."""
        sizes = np.diff(self.bounds)
        key_indices = key_indices[np.argsort(sizes[key_indices], kind="stable")]
        for group in np.split(key_indices, run_starts(sizes[key_indices]))[1:]:
            size = int(sizes[group[0]])
            for batch in np.array_split(
                group, min(len(group), len(group) * size // _CELL_BATCH_SIZE + 1)
            ):
                yield batch, self.bounds[batch, None] + np.arange(size)


@dataclass(frozen=True)
class CellBlocks:
    """Materialized matrix blocks and their routing table. `is_split` is true if any key is salted across blocks."""

    blocks: DataFrame
    routes: DataFrame
    n_tasks: int
    is_split: bool

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        dims: int,
        share_cells: int = 100_000,
        *,
        number_bytes: int = 8,
    ) -> "CellBlocks":
        """Build blocks from a materialized (key, partner, value) DataFrame.

        Blocks are sized for vectors of `dims` elements of `number_bytes` bytes each. A key with more than
        `share_cells` cells is salted into shards of about that size, each in a different block.
        """
        cells = cells.toDF("key", "partner", "value")
        partitioner = _Dealer.of(cells, dims * number_bytes, share_cells)
        blocks = partitioner.store(partitioner.deal(cells))
        routes = materialize(
            blocks.select(explode("partners").alias("partner"), *_BLOCK_KEYS)
        )
        return cls(
            blocks.drop("partners"),
            routes,
            partitioner.n_tasks,
            partitioner.hot is not None,
        )

    def deliveries(self, vectors: DataFrame) -> DataFrame:
        """Replicate each (partner, vector) row once per block that references the partner."""
        return join_by_key(self.routes, vectors.toDF("partner", "vec"), "partner")

    def apply(
        self, vectors: DataFrame, func: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each block. `vectors` must contain one row for every partner."""
        routed_vectors = self.deliveries(vectors).repartitionById(self.n_tasks, "task")
        return _apply_cogrouped(
            self.blocks, routed_vectors, _unpack_row_vectors, func, schema
        )

    def times(self, vectors: DataFrame, dims: int) -> DataFrame:
        """Multiply the matrix by `vectors`, returning each key's weighted sum of partner vectors as (`key`, `vec`)."""

        def multiply(block: Block) -> pa.Table:
            sums = np.empty((len(block.keys), dims))
            for batch, cells in block.by_size(np.arange(len(block.keys))):
                sums[batch] = (
                    block.values[cells][:, None]
                    @ block.vectors.take(block.slots[cells], axis=0)
                )[:, 0]
            return pa.table({"key": block.keys, "vec": to_vectors(sums)})

        key_type = self.blocks.schema["keys"].dataType.elementType.simpleString()
        partial_sums = self.apply(
            vectors, multiply, f"key {key_type}, vec array<double>"
        )
        return (
            partial_sums.groupBy("key").agg(vector_sum("vec", dims).alias("vec"))
            if self.is_split
            else partial_sums
        )


@dataclass(frozen=True)
class Side:
    """The row-partitioned or column-partitioned `blocks` of a matrix stored in both orientations.

    Within a block, a key's `targets` are the opposite side's blocks that hold the same cells. A key therefore
    never has more targets than cells, and different shards of a salted key may list the same target.
    """

    blocks: DataFrame
    n_tasks: int
    is_split: bool

    @classmethod
    def both(
        cls,
        cells: DataFrame,
        dims: int,
        share_cells: int = 100_000,
        *,
        number_bytes: int = 8,
    ) -> list["Side"]:
        """Build the row and column sides from a materialized (row, column, value) DataFrame.

        Cells are partitioned as in `CellBlocks.of`.
        """
        spark = cells.sparkSession
        cells = cells.toDF("key", "partner", "value")
        orientations = cells, _swap_columns(cells, key="partner")
        partitioner_factories = (
            partial(_Dealer.of, df, dims * number_bytes, share_cells)
            for df in orientations
        )
        row_partitioner, column_partitioner = run_concurrently(
            spark, *partitioner_factories
        )
        by_column = column_partitioner.deal(
            _swap_columns(row_partitioner.deal(cells), key="partner", place="opposite")
        )
        by_row = _swap_columns(by_column, key="partner", place="opposite")

        def build_side(partitioner: _Dealer, assigned_cells: DataFrame) -> Side:
            blocks = partitioner.store(
                assigned_cells.withColumn("target", col("opposite.block")).drop(
                    "opposite"
                )
            )
            return cls(blocks, partitioner.n_tasks, partitioner.hot is not None)

        return run_concurrently(
            spark,
            partial(build_side, row_partitioner, by_row),
            partial(build_side, column_partitioner, by_column),
        )

    def shares(self) -> DataFrame:
        """Return one (`key`, `whole`, `targets`) row per key per block."""
        return self.blocks.select(inline(arrays_zip("keys", "whole", "targets"))).toDF(
            "key", "whole", "targets"
        )

    def apply(
        self, vectors: DataFrame, func: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each block, using the opposite side's (`key`, `vec`, `targets`) rows.

        `vec` holds packed floats. A key's `targets` must list each block that needs its vector exactly once.
        """
        packed_schema = (
            f"block int, partners array<{dict(vectors.dtypes)['key']}>, vectors binary"
        )
        packed = vectors.mapInArrow(_pack_block_vectors, packed_schema).withColumn(
            "task", col("block") % self.n_tasks
        )
        return _apply_cogrouped(
            self.blocks,
            packed.repartitionById(self.n_tasks, "task"),
            _unpack_block_vectors,
            func,
            schema,
        )


@dataclass(frozen=True)
class _Dealer:
    """Hash-partitions cells into blocks. `hot` holds each skewed key's shard count (`n_shares`), if there are any."""

    n_blocks: int
    n_tasks: int
    hot: DataFrame | None

    @classmethod
    def of(cls, cells: DataFrame, vector_bytes: int, share_cells: int) -> "_Dealer":
        spark = cells.sparkSession
        max_vectors = _BLOCK_BYTES // vector_bytes
        key_counts = cells.groupBy("key").agg(count("*").alias("n"))
        n_shards = ceil(col("n") / min(share_cells, max_vectors))
        (max_shards,), degree_histogram = run_concurrently(
            spark,
            key_counts.agg(zeroifnull(F.max(n_shards))).first,
            cells.groupBy("partner")
            .agg(count("*").alias("n"))
            .groupBy("n")
            .count()
            .collect,
        )
        n_blocks = max(
            count_blocks(
                dict(degree_histogram),
                max_vectors,
                spark.sparkContext.defaultParallelism,
            ),
            max_shards,
        )
        hot_keys = key_counts.filter(n_shards > 1).select(
            "key", n_shards.alias("n_shares")
        )
        return cls(
            n_blocks,
            min(n_blocks, get_max_tasks(spark)),
            materialize(hot_keys) if max_shards > 1 else None,
        )

    def deal(self, cells: DataFrame) -> DataFrame:
        """Assign cells to blocks, adding a `place` struct of `task`, `block` and `whole` (true for unsalted keys)."""
        if self.hot is None:
            cells = cells.withColumn("n_shares", lit(1))
        else:
            cells = materialize(
                join_by_key(cells, self.hot, "key", "left").fillna({"n_shares": 1})
            )
        block_id = pmod(
            F.hash("key") + pmod(xxhash64("partner"), "n_shares"), lit(self.n_blocks)
        ).cast("int")
        fields = (
            (block_id % self.n_tasks).alias("task"),
            block_id.alias("block"),
            (col("n_shares") == 1).alias("whole"),
        )
        return cells.withColumn("place", struct(*fields)).drop("n_shares")

    def store(self, assigned_cells: DataFrame) -> DataFrame:
        """Materialize one row per block, with `targets` if the cells have a `target` column, otherwise `partners`."""
        dtypes = dict(assigned_cells.dtypes)
        routing_field = (
            "targets array<array<int>>"
            if "target" in dtypes
            else f"partners array<{dtypes['partner']}>"
        )
        schema = (
            f"task int, block int, keys array<{dtypes['key']}>, whole array<boolean>, bounds array<int>, "
            f"slots array<int>, values array<double>, {routing_field}"
        )
        cells = (
            assigned_cells.withColumn("value", col("value").cast("double"))
            .select("*", "place.*")
            .drop("place")
        )
        packed = (
            cells.repartitionById(self.n_tasks, "task")
            .groupBy(*_BLOCK_KEYS)
            .applyInArrow(_pack_block, schema)
        )
        return materialize_with_partitioning(
            packed.repartitionById(self.n_tasks, "task").sortWithinPartitions(
                *_BLOCK_KEYS
            )
        )


def count_blocks(degree_histogram: dict[int, int], max_vectors: int, cores: int) -> int:
    """Return the smallest block count, a multiple of `cores`, that keeps the expected block size within limits.

    The limits are `max_vectors` distinct partners and `_BLOCK_CELLS` cells. `degree_histogram` maps a cell count
    to the number of partners with that count. With b blocks, a partner with n cells is absent from a given block
    with probability (1 - 1/b)^n.
    """
    degrees = np.array(list(degree_histogram), float)
    counts = np.array(list(degree_histogram.values()), float)
    n_blocks = cores * max(1, math.ceil(degrees @ counts / (cores * _BLOCK_CELLS)))
    while counts @ (1 - (1 - 1 / n_blocks) ** degrees) > max_vectors:
        n_blocks += cores
    return n_blocks


def _swap_columns(cells: DataFrame, **pairs: str) -> DataFrame:
    renames = pairs | {right: left for left, right in pairs.items()}
    return cells.toDF(*(renames.get(name, name) for name in cells.columns))


def _pack_block_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group keys and vectors by target block and pack them in chunks into (`block`, `partners`, `vectors`) rows."""
    for batch in coalesce_batches(filter(len, batches), _PARCELLED_AT_ONCE):
        block_ids, vectors = batch["targets"].flatten().to_numpy(), unpack_vectors(
            batch["vec"], np.uint8, (-1,)
        )
        order = np.argsort(block_ids, kind="stable")
        source_rows = np.repeat(
            np.arange(len(batch)), batch["targets"].value_lengths().to_numpy()
        )
        for group in np.split(order, run_starts(block_ids[order]))[1:]:
            rows, offsets = source_rows[group], np.append(
                np.arange(0, len(group), _PARCEL_VECTORS), len(group)
            )
            partners = pa.ListArray.from_arrays(
                offsets.astype(np.int32), batch["key"].take(rows)
            )
            packed = pa.array(
                [vectors[chunk].tobytes() for chunk in np.split(rows, offsets[1:-1])]
            )
            yield pa.record_batch(
                {
                    "block": block_ids[group[offsets[:-1]]],
                    "partners": partners,
                    "vectors": packed,
                }
            )


def _unpack_block_vectors(parcels: pa.Table) -> tuple[pa.ChunkedArray, np.ndarray]:
    partners = pc.list_flatten(parcels["partners"])
    buffer = get_string_buffers(parcels["vectors"].combine_chunks())[0]
    return partners, buffer.view(np.float32).reshape(len(partners), -1)


def _unpack_row_vectors(rows: pa.Table) -> tuple[pa.ChunkedArray, np.ndarray]:
    return rows["partner"], to_matrix(rows["vec"], len(rows["vec"][0]))


def _apply_cogrouped(
    blocks: DataFrame,
    routed_vectors: DataFrame,
    unpack: Callable,
    func: Callable[[Block], pa.Table],
    schema: str,
) -> DataFrame:
    def process_block(packed_block: pa.Table, vector_table: pa.Table) -> pa.Table:
        freeze_loaded_objects()
        keys, *arrays = (
            packed_block[name][0].values
            for name in ("keys", "whole", "bounds", "slots", "values")
        )
        targets = (
            packed_block["targets"][0].values
            if "targets" in packed_block.column_names
            else None
        )
        whole, bounds, slots, values = (
            array.to_numpy(zero_copy_only=False) for array in arrays
        )
        partners, vectors = unpack(vector_table)
        # Remap the slots and leave the vectors in arrival order, since sorting would copy them.
        order = pc.sort_indices(partners).to_numpy().astype(np.int32)
        return func(Block(keys, whole, bounds, order[slots], values, vectors, targets))

    return (
        blocks.groupBy(*_BLOCK_KEYS)
        .cogroup(routed_vectors.groupBy(*_BLOCK_KEYS))
        .applyInArrow(process_block, schema)
    )


def _pack_block(cells: pa.Table) -> pa.Table:
    """Pack a block's cells into a single row of arrays in CSR layout."""
    cells = (
        cells.sort_by([("key", "ascending"), ("partner", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    starts = run_starts(cells["key"].dictionary_encode().indices.to_numpy())
    partners = cells["partner"].unique().sort()
    arrays = {
        "keys": cells["key"].take(starts),
        "whole": cells["whole"].take(starts),
        "bounds": np.append(starts, len(cells)).astype(np.int32),
        "slots": pc.index_in(cells["partner"], partners),
        "values": cells["value"],
    }
    if "target" in cells.column_names:
        arrays["targets"] = _distinct_per_segment(
            cells["target"].to_numpy(), arrays["bounds"]
        )
    else:
        arrays["partners"] = partners
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    return pa.table({name: cells[name][:1] for name in _BLOCK_KEYS} | list_columns)


def _distinct_per_segment(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the distinct values in each segment between consecutive `offsets`. Values must be non-negative."""
    segment_prefixes = np.arange(len(offsets), dtype=np.int64) << 32
    composite_keys = np.sort(
        np.repeat(segment_prefixes[:-1], np.diff(offsets)) | values
    )
    composite_keys = composite_keys[run_starts(composite_keys)]
    return pa.ListArray.from_arrays(
        np.searchsorted(composite_keys, segment_prefixes),
        composite_keys.astype(np.int32),
    )
