"""Near-duplicate embedding detection using E8 lattice hashing, with every link verified by cosine similarity.

Vectors that share a lattice cell, either their own or a probed neighbour, are candidates. Links are counted
during verification and never materialized, because a large group of duplicates produces too many pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from thawline.functions.arrow import to_matrix
from thawline.llm.components import label_connected_components
from thawline.llm.documents import broadcast_if_small
from thawline.llm.lattice import LatticeHash
from thawline.llm.tiles import assign_tiles, map_tiles
from thawline.operators.components import connected_components
from thawline.operators.joins import join_by_key
from thawline.sources.scratch import frees_unread_tables, materialize

_ROWS_PER_BATCH = 512
_ROUNDING_MARGIN = 1e-9


@frees_unread_tables
def similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    recall: float = 0.99,
    unrelated: float | None = None,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `threshold`.

    A pair at exactly the threshold is found with probability `recall`, and more similar pairs with higher
    probability. Pairs below the threshold are never linked. `unrelated` is the typical similarity of two rows,
    used to tune the hash. By default it is measured, since many encoders produce vectors in a narrow cone.

    Returns one row per row of `vectors`: `vec_id`, `n_links` (the number of other rows linked directly),
    `component_id` (the smallest reachable id) and `kept`. Vectors that are null, empty or zero, or that
    contain a null or non-finite value, are never linked, nor are vectors of different dimensions.
    A row with a null id has no links, is kept and has a null component. Duplicate rows link with each
    other; rows with the same id belong to the same component. Vectors may have any dimension,
    and empty input returns no rows.
    """
    if not (-1 < (unrelated or 0) < threshold and 0 < threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "need -1 < unrelated < threshold, 0 < threshold < 1 and 0 < recall < 1"
        )
    is_valid = isnotnull("vec_id") & _is_finite_nonzero(col("embedding"))
    rows = vectors.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("vector")
    )

    # Deduplicate equal vectors into one point weighted by row count. Materialize to keep the point ids stable.
    points = (
        rows.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
    )
    points = materialize(points.withColumn("id", xxhash64("first", "vector")))
    unrelated = _mean_cosine(points) if unrelated is None else unrelated
    lattice_hash = LatticeHash.tuned(points.count(), threshold, recall, unrelated, seed)
    candidates = materialize(
        _label_balls(points, _group_by_cells(points, lattice_hash), threshold)
    )

    members = candidates.select(
        explode("groups").alias("group"), "id", "label", lit(1).alias("weight")
    )
    tiled = assign_tiles(members, block_rows).join(
        candidates.drop("label", "centre"), "id"
    )
    verified = map_tiles(
        tiled,
        lambda tile: _verify_candidates(tile, threshold),
        "id long, n long, first long, reached long",
    )
    verified = materialize(verified)

    ball_sizes = candidates.groupBy("label").agg(F.sum("copies").alias("in_ball"))
    ball_link_counts = join_by_key(candidates, ball_sizes, "label").select(
        "id", (col("in_ball") - col("copies")).alias("n")
    )
    neighbour_counts = (
        verified.select("id", "n")
        .union(ball_link_counts)
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    n_links = coalesce("n", lit(0)) + col("copies") - 1
    # Use a 128-bit digest as the join key between rows and points to avoid shuffling the vectors again.
    digest = struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    ).alias("digest")
    link_counts = points.select("id", "first", "copies", digest).join(
        neighbour_counts, "id", "left"
    )
    link_counts = link_counts.select(
        "digest", "first", n_links.alias("n_links")
    ).filter(col("n_links") > 0)
    rows_with_counts = materialize(
        join_by_key(rows.select("vec_id", digest), link_counts, "digest", "left").drop(
            "digest"
        )
    )

    edges = verified.select("first", "reached").union(
        candidates.select("first", "centre")
    )
    components = connected_components(
        edges.union(rows_with_counts.select("vec_id", "first"))
    ).toDF("vec_id", "component_id")
    component_id = coalesce("component_id", "vec_id")
    return join_by_key(rows_with_counts, components, "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )


def _mean_cosine(points: DataFrame) -> float:
    """Compute the mean pairwise cosine from the sum of unit vectors. Pairs of different dimensions count as 0."""

    def sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, unit_vectors in _iter_unit_vectors_by_dim(batch["vector"]):
                yield pa.record_batch({"total": [unit_vectors.sum(axis=0)]})

    partial_sums = points.select("vector").mapInArrow(
        sum_unit_vectors, "total array<double>"
    )
    entries = partial_sums.select(size("total").alias("length"), posexplode("total"))
    totals = entries.groupBy("length", "pos").agg(F.sum("col").alias("total"))
    n = points.count()
    squared_norm = totals.agg(F.sum(col("total") ** 2)).first()[0]
    return (squared_norm - n) / (n * (n - 1)) if n > 1 else 0.0


def _group_by_cells(points: DataFrame, lattice_hash: LatticeHash) -> DataFrame:
    """Return each `id` that shares a cell, with its sorted `groups`. Cells with the same smallest id form one group."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, unit_vectors in _iter_unit_vectors_by_dim(batch["vector"]):
                cells = lattice_hash.cells(unit_vectors)
                yield pa.record_batch(
                    {
                        "cell": cells.ravel(),
                        "id": batch["id"].take(rows.repeat(cells.shape[1])),
                    }
                )

    assignments = materialize(
        points.select("id", "vector").mapInArrow(assign_cells, "cell long, id long")
    )
    # Most cells hold one point. Count by cell key first so that ids are shuffled only for shared cells.
    shared_cells = materialize(
        assignments.groupBy("cell").count().filter(col("count") > 1).select("cell")
    )
    collisions = materialize(
        assignments.join(broadcast_if_small(shared_cells), "cell", "semi")
    )
    grouped = join_by_key(
        collisions, collisions.groupBy("cell").agg(F.min("id").alias("group")), "cell"
    )
    return grouped.groupBy("id").agg(sort_array(collect_set("group")).alias("groups"))


def _label_balls(
    points: DataFrame, point_groups: DataFrame, threshold: float
) -> DataFrame:
    """Label each candidate with its first group's leader if within half the threshold angle, else with its own id.

    By the triangle inequality, all points with the same `label` are linked with each other.
    """
    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN

    @arrow_udf("boolean")
    def is_near(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        mask = np.zeros(len(vectors), bool)
        for (rows, unit_vectors), (_, unit_centres) in zip(
            _iter_unit_vectors_by_dim(vectors), _iter_unit_vectors_by_dim(centres)
        ):
            mask[rows] = np.einsum("ij,ij->i", unit_vectors, unit_centres) >= min_cosine
        return pa.array(mask)

    leaders = points.select(
        col("id").alias("leader"), struct("first", "vector").alias("led_by")
    )
    with_leader = join_by_key(
        points.join(point_groups, "id").withColumn("leader", col("groups")[0]),
        leaders,
        "leader",
    )
    same_dim = size("vector") == size("led_by.vector")
    in_ball = same_dim & is_near(
        "vector", when(same_dim, col("led_by.vector")).otherwise(col("vector"))
    )
    return with_leader.withColumn("near", in_ball).select(
        *points.columns,
        "groups",
        when(col("near"), col("leader")).otherwise(col("id")).alias("label"),
        when(col("near"), col("led_by.first")).alias("centre"),
    )


def _verify_candidates(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return each linked point's count of linked rows (`n`) and smallest reachable id (`reached`) within a tile."""
    tile = tile.sort_by("first")
    left, right = (
        tile[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
    )
    dims = tile["vector"].value_lengths().to_numpy()
    labels = tile["label"].to_numpy()
    unit_vectors = np.zeros((len(tile), dims.max()))
    for rows, chunk in _iter_unit_vectors_by_dim(tile["vector"]):
        unit_vectors[rows, : chunk.shape[1]] = chunk
    adjacency = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
        labels[left, None] != labels[right]
    )
    adjacency &= dims[left, None] == dims[right]

    # A pair that shares several groups is counted only in the first one.
    groups = tile["groups"].flatten().to_numpy()
    parent_rows = tile["groups"].value_parent_indices().to_numpy()
    is_earlier = groups < tile["group"][0].as_py()
    earlier_groups, group_indices = np.unique(groups[is_earlier], return_inverse=True)
    membership = np.zeros((len(tile), len(earlier_groups)), np.float32)
    membership[parent_rows[is_earlier], group_indices] = 1
    adjacency &= membership[left] @ membership[right].T == 0

    n_links = np.zeros(len(tile), np.int64)
    copies = tile["copies"].to_numpy()
    n_links[left], n_links[right] = adjacency @ copies[right], copies[left] @ adjacency
    src, dst = np.nonzero(adjacency)
    components = label_connected_components(
        len(tile), np.flatnonzero(left)[src], np.flatnonzero(right)[dst]
    )
    columns = {
        "id": tile["id"],
        "n": n_links,
        "first": tile["first"],
        "reached": tile["first"].take(components),
    }
    return pa.record_batch(columns).filter(n_links > 0)


def _iter_unit_vectors_by_dim(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and double-precision unit vectors in bounded batches of equal dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        dim_rows = np.flatnonzero(dims == dim)
        for rows in np.split(
            dim_rows, range(_ROWS_PER_BATCH, len(dim_rows), _ROWS_PER_BATCH)
        ):
            matrix = to_matrix(vectors.take(rows), dim).astype(np.float64)
            # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
            matrix = np.ldexp(
                matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
            )
            yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
