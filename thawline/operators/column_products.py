"""Compute inner products between sparse matrix columns without shuffling column pairs.

Columns are hashed into groups, and each pair of groups forms a tile processed by one task. A row's cells in
one group are replicated once to each tile whose other group also has cells in that row. Each tile therefore
has all the data for its column pairs, and its sums need no further aggregation. The replicated cells are
shuffled as compressed payloads.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from thawline.functions.arrow import run_starts
from thawline.functions.workers import enable_arrow_memory_release
from thawline.operators.joins import join_by_key
from thawline.operators.matrix import cell_products, transpose
from thawline.sources.scratch import materialize

_TILE_PRODUCTS = 100_000_000
_PRODUCTS_AT_ONCE = 250_000
_PAIR_COLUMNS = ("col_i", "col_j", "n_shared", "product", "sum_i", "sum_j")


def column_products(matrix: DataFrame, max_group_cells: int = 4_000_000) -> DataFrame:
    """Compute the inner product of each column pair `col_i` <= `col_j` that shares a row.

    Returns (`col_i`, `col_j`, `n_shared`, `product`, `sum_i`, `sum_j`). Expects a materialized matrix of doubles.
    Each group is limited to roughly `max_group_cells` cells. If a single column exceeds that limit, it cannot
    fit in a tile, so this falls back to shuffling the products.
    """
    spark = matrix.sparkSession
    cell_count = col("count")
    column_stats = materialize(
        matrix.groupBy("col_id").agg(
            F.sum("value").alias("sum"), count("*").alias("count")
        )
    )
    n_cells, max_column_cells = column_stats.agg(
        zeroifnull(F.sum(cell_count)), zeroifnull(F.max(cell_count))
    ).first()
    if max_column_cells > max_group_cells:
        return _compute_products_by_shuffle(matrix, column_stats.drop("count"))

    cells = matrix.filter("row_id IS NOT NULL AND col_id IS NOT NULL")
    n_products = (
        cells.groupBy("row_id")
        .count()
        .agg(zeroifnull(F.sum(cell_count / 2 * cell_count)))
        .first()[0]
    )
    min_tiles = max(spark.sparkContext.defaultParallelism, n_products / _TILE_PRODUCTS)
    n_groups = math.ceil(max(n_cells / max_group_cells, math.sqrt(2 * min_tiles)))
    group = pmod(xxhash64("col_id"), lit(n_groups)).cast("int").alias("group")

    key_type = dict(matrix.dtypes)["col_id"]
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(2 * n_cells / max_group_cells)
    )
    payloads = (
        cells.repartition(n_partitions, "row_id")
        .select("row_id", "col_id", zeroifnull("value").alias("value"), group)
        .mapInArrow(
            partial(_pack_tile_cells, n_groups),
            "group int, other int, source int, cells binary",
        )
    )
    other_group = explode(sequence(lit(0), lit(n_groups - 1))).alias("other")
    sums = column_stats.filter(isnotnull("col_id")).select(
        "col_id", "sum", group, other_group
    )
    low = least("group", "other")
    high = greatest("group", "other")
    tiles = payloads.unionByName(sums, allowMissingColumns=True).repartitionById(
        n_groups * (n_groups + 1) // 2, (high * (high + 1) / 2 + low).cast("int")
    )
    schema = f"col_i {key_type}, col_j {key_type}, n_shared long, product double, sum_i double, sum_j double"
    return tiles.mapInArrow(_multiply_tile, schema)


def _compute_products_by_shuffle(matrix: DataFrame, sums: DataFrame) -> DataFrame:
    products = (
        cell_products(transpose(matrix), matrix)
        .toDF("col_i", "col_j", "value")
        .filter("col_i <= col_j")
    )
    pairs = products.groupBy("col_i", "col_j").agg(
        count("*").alias("n_shared"), F.sum("value").alias("product")
    )
    for side in "ij":
        pairs = join_by_key(
            pairs, sums.toDF(f"col_{side}", f"sum_{side}"), f"col_{side}"
        )
    return pairs.select(*_PAIR_COLUMNS)


def _pack_tile_cells(
    n_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each (`group`, `other`), pack this partition's cells in `group` whose rows also have cells in `other`."""
    enable_arrow_memory_release()
    if not (cells := list(batches)):
        return
    cells = pa.concat_batches(cells)
    cells = cells.append_column(
        "row", cells["row_id"].dictionary_encode().indices
    ).drop_columns("row_id")
    # This sort order compresses well: equal columns and values are adjacent, and row deltas are small.
    cells = cells.sort_by(
        [(name, "ascending") for name in ("group", "col_id", "value", "row")]
    )
    rows = cells["row"].to_numpy()
    groups = np.arange(n_groups, dtype=np.int32)
    offsets = np.append(np.searchsorted(cells["group"].to_numpy(), groups), len(cells))
    partition_ids = np.full_like(groups, TaskContext.get().partitionId())
    for other_group, (start, stop) in enumerate(pairwise(offsets)):
        matched = np.flatnonzero(np.isin(rows, rows[start:stop], kind="table"))
        payloads = [
            _compress_cells(cells.take(indices))
            for indices in np.split(matched, np.searchsorted(matched, offsets[1:-1]))
        ]
        routing_keys = {
            "group": groups,
            "other": np.full_like(groups, other_group),
            "source": partition_ids,
        }
        yield pa.record_batch(routing_keys | {"cells": payloads})


def _compress_cells(cells: pa.RecordBatch) -> bytes:
    """Serialize cells to a zstd-compressed Arrow stream with delta-encoded, byte-shuffled row indices."""
    deltas = np.diff(cells["row"].to_numpy(), prepend=np.int32(0))
    byte_planes = deltas.view(np.uint8).reshape(-1, 4).T.ravel().view(np.int32)
    batch = cells.select(["col_id", "value"]).append_column(
        "planes", pa.array(byte_planes)
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress_cells(payload: bytes) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Decode a `_compress_cells` payload into row indices, column ids and values."""
    columns, values, byte_planes = pa.ipc.open_stream(payload).read_next_batch().columns
    deltas = (
        byte_planes.to_numpy().view(np.uint8).reshape(4, -1).T.ravel().view(np.int32)
    )
    return deltas.cumsum(dtype=np.int32), columns, values.to_numpy()


def _multiply_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a tile's column-pair products in chunks of whole left-side columns."""
    enable_arrow_memory_release()
    sum_batches = []
    payloads_by_source = {}
    is_diagonal = False
    for batch in batches:
        is_diagonal = batch["group"].equals(batch["other"])
        sum_batches.append(
            batch.select(["col_id", "sum"]).filter(batch["source"].is_null())
        )
        for idx in np.flatnonzero(
            batch["source"].is_valid().to_numpy(zero_copy_only=False)
        ):
            source, group, payload = (
                batch[name][idx].as_py() for name in ("source", "group", "cells")
            )
            payloads_by_source.setdefault(source, {})[group] = payload
    if not payloads_by_source:
        return
    ids, sums = pa.concat_batches(sum_batches).sort_by("col_id").columns
    (left_cols, left_values, match_starts, match_counts), (right_cols, right_values) = (
        _match_tile_cells(payloads_by_source, ids)
    )

    order = np.argsort(left_cols, kind="stable")
    n_products = np.bincount(left_cols, match_counts, len(ids))
    offsets = np.append(0, np.bincount(left_cols, minlength=len(ids)).cumsum())
    for chunk in filter(
        len,
        np.split(
            order,
            offsets[
                run_starts((n_products.cumsum() - n_products) // _PRODUCTS_AT_ONCE)
            ],
        ),
    ):
        counts = match_counts[chunk]
        matched = np.repeat(
            match_starts[chunk] - counts.cumsum() + counts, counts
        ) + np.arange(counts.sum())
        left = np.repeat(left_cols[chunk].astype(np.int64), counts)
        right = right_cols[matched]
        # A diagonal tile is a self-join, so drop the mirrored duplicate of each pair.
        mask = left <= right if is_diagonal else slice(None)
        pairs, inverse, n_shared = np.unique(
            (left << 32 | right)[mask], return_inverse=True, return_counts=True
        )
        products = np.bincount(
            inverse,
            (np.repeat(left_values[chunk], counts) * right_values[matched])[mask],
        )
        i, j = (
            ufunc(pairs >> 32, pairs & 0xFFFFFFFF) for ufunc in (np.minimum, np.maximum)
        )
        yield pa.record_batch(
            [ids.take(i), ids.take(j), n_shared, products, sums.take(i), sums.take(j)],
            _PAIR_COLUMNS,
        )


def _match_tile_cells(
    payloads_by_source: dict[int, dict[int, bytes]], ids: pa.Array
) -> list[list[np.ndarray]]:
    """Decode a tile's payloads, keyed by source partition and group, into left-side and right-side cell arrays.

    Each cell has its column's index in `ids` and its value. Left cells also have the start offset and count of
    the right cells in the same row. Empties `payloads_by_source` in place.
    """
    left, right, n_right = [], [], 0
    for source in sorted(payloads_by_source):
        payloads = payloads_by_source.pop(source)
        rows, columns, values = _decompress_cells(payloads[max(payloads)])
        order = np.argsort(rows)
        counts = np.bincount(rows).astype(np.int32)
        right.append((pc.index_in(columns, ids).to_numpy()[order], values[order]))
        row_starts = n_right + counts.cumsum(dtype=np.int32) - counts
        n_right = n_right + len(order)
        rows, columns, values = _decompress_cells(payloads[min(payloads)])
        left.append(
            (
                pc.index_in(columns, ids).to_numpy(),
                values,
                row_starts[rows],
                counts[rows],
            )
        )
    return [[*map(np.concatenate, zip(*side))] for side in (left, right)]
