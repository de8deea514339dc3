"""An index of doc blocks with an upper bound on the scores in each block.

Docs are sorted by cluster and norm, with similar clusters adjacent, and split into fixed-size
blocks. Within a block, each cluster's docs are recursively bisected into leaves of similar docs. Each
leaf has a bounding cone around its cluster centre, so the angle between a user and any doc in the leaf
is at least the user's angle to that centre minus the cone's half-angle. Each leaf also has a bounding
box, which gives the tighter bound for users who answered few questions.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, floor

from thawline.functions.arrow import run_starts, to_matrix, to_padded_matrix, to_vectors
from thawline.functions.selection import best_per_row
from thawline.functions.vectors import SCORE_DECIMALS
from thawline.operators.directions import (
    find_nearest_centres,
    split_into_chunks,
    l2_normalize_rows,
)
from thawline.operators.ordering import global_rank
from thawline.sources.scratch import materialize

# Allows for rounding error in angles near 0, where arccos is ill-conditioned.
_ANGLE_MARGIN = 1e-6

# Every task holds the bounds of all leaves (parts) and evaluates them for each user, so the leaf count is
# capped both overall and per block. Beyond those caps, the leaf size grows instead.
_LEAST_PART_DOCS = 16
_PARTS_PER_BLOCK = 64
_MOST_PARTS = 32_768


@dataclass(frozen=True)
class ConeIndex:
    """The offset of each block's first cone, plus each cone's cluster and angle, norm and weight statistics."""

    centres: np.ndarray
    first_of_block: np.ndarray
    cluster: np.ndarray
    widest: np.ndarray
    usual: np.ndarray
    longest: np.ndarray
    shortest: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray

    def most_promising(self, k: int) -> Column:
        """Return the top `k` blocks by estimated score for the user's `vec`, highest first."""
        k, block_ids = min(k, len(self.first_of_block)), np.arange(
            len(self.first_of_block)
        )

        @arrow_udf("array<int>")
        def select_top_blocks(vectors: pa.Array) -> pa.Array:
            users = to_padded_matrix(vectors, self.centres.shape[1])
            blocks = []
            for chunk in split_into_chunks(users, len(self.cluster)):
                estimated_scores = (
                    (chunk @ self.centres.T)[:, self.cluster]
                    * self.longest
                    * np.cos(self.usual)
                )
                blocks.append(
                    best_per_row(self._best_of_block(estimated_scores), block_ids, k)[
                        1
                    ].astype(np.int32)
                )
            return pa.ListArray.from_arrays(
                np.arange(len(users) + 1) * k, np.concatenate(blocks)
            )

        return select_top_blocks("vec")

    def in_reach(self) -> Column:
        """Return the blocks whose upper bound is at least the user's `floor`, or all blocks if `floor` is null."""

        @arrow_udf("array<int>")
        def select_candidate_blocks(
            vectors: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            users = to_padded_matrix(vectors, self.centres.shape[1])
            thresholds = thresholds.fill_null(-np.inf).to_numpy()
            counts, blocks = [[0]], []
            for rows in split_into_chunks(np.arange(len(users)), len(self.cluster)):
                is_candidate = (
                    self.bounds(users[rows]) + 10.0**-SCORE_DECIMALS
                    >= thresholds[rows, None]
                )
                counts.append(is_candidate.sum(axis=1))
                blocks.append(is_candidate.nonzero()[1].astype(np.int32))
            return pa.ListArray.from_arrays(
                np.concatenate(counts).cumsum(), np.concatenate(blocks)
            )

        return select_candidate_blocks("vec", "floor")

    def bounds(self, users: np.ndarray) -> np.ndarray:
        """Compute an upper bound on the doc scores for each user and block."""
        norms = np.linalg.norm(users, axis=1, keepdims=True)
        angles = np.arccos(np.clip(l2_normalize_rows(users) @ self.centres.T, -1, 1))[
            :, self.cluster
        ]
        cosines = np.cos(np.maximum(angles - self.widest - _ANGLE_MARGIN, 0))
        cone_bounds = (
            norms * cosines * np.where(cosines > 0, self.longest, self.shortest)
        )
        box_bounds = (
            np.maximum(users, 0) @ self.highest.T + np.minimum(users, 0) @ self.lowest.T
        )
        return self._best_of_block(
            np.minimum(cone_bounds, box_bounds) + 1e-12 * norms * self.longest
        )

    def _best_of_block(self, cone_scores: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(cone_scores, self.first_of_block, axis=1)


def build_cone_index(
    docs: DataFrame, centres: np.ndarray, block_size: int
) -> tuple[DataFrame, ConeIndex]:
    """Assign each doc to a `block` and return the docs with the cone index of those blocks."""
    centres, dims = _order_centres_by_proximity(centres), centres.shape[1]

    @arrow_udf("cluster long, angle double, length double")
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, dims)
        clusters = find_nearest_centres(matrix, centres, 1).ravel()
        norms = np.linalg.norm(matrix, axis=1)
        angles = np.arccos(
            np.clip((l2_normalize_rows(matrix) * centres[clusters]).sum(axis=1), -1, 1)
        )
        # A zero vector lies in every cone, so set its angle to 0.
        return pa.StructArray.from_arrays(
            [clusters, angles * (norms > 0), norms], ["cluster", "angle", "length"]
        )

    clustered = materialize(
        docs.select("doc_id", "vec", assign_clusters("vec").alias("at")).select(
            "doc_id", "vec", "at.*"
        )
    )
    ranked = global_rank(clustered, ["cluster", desc("length"), "doc_id"], "place")
    blocks = ranked.withColumn("block", floor(col("place") / block_size).cast("int"))
    leaf_size = max(
        _LEAST_PART_DOCS,
        block_size // _PARTS_PER_BLOCK,
        clustered.count() // _MOST_PARTS,
    )
    schema = (
        "block int, cluster long, widest double, usual double, longest double, shortest double, "
        "highest array<double>, lowest array<double>"
    )
    bounds = blocks.groupBy("block").applyInArrow(
        lambda block: _compute_block_bounds(block, leaf_size), schema
    )
    columns = bounds.toArrow().sort_by("block").columns
    block_ids, *cone_stats = (column.to_numpy() for column in columns[:-2])
    index = ConeIndex(
        centres,
        run_starts(block_ids),
        *cone_stats,
        *(to_matrix(corner, dims) for corner in columns[-2:]),
    )
    return blocks.select("block", "doc_id", "vec"), index


def _compute_block_bounds(block: pa.Table, leaf_size: int) -> pa.Table:
    """Compute the bounding cone and bounding box of each leaf in a block."""
    block = block.sort_by("place")
    vectors = to_matrix(block["vec"], len(block["vec"][0]))
    clusters = np.split(
        np.arange(len(block)), run_starts(block["cluster"].to_numpy())[1:]
    )
    leaves = [
        leaf
        for rows in clusters
        for leaf in _bisect_by_principal_axis(vectors, rows, leaf_size)
    ]
    angles = block["angle"].to_numpy()
    norms = block["length"].to_numpy()
    first_rows = block.take([leaf[0] for leaf in leaves])
    return pa.table(
        {
            "block": first_rows["block"],
            "cluster": first_rows["cluster"],
            "widest": [angles[leaf].max() for leaf in leaves],
            "usual": [angles[leaf].mean() for leaf in leaves],
            "longest": [norms[leaf].max() for leaf in leaves],
            "shortest": [norms[leaf].min() for leaf in leaves],
            "highest": to_vectors(
                np.array([vectors[leaf].max(axis=0) for leaf in leaves])
            ),
            "lowest": to_vectors(
                np.array([vectors[leaf].min(axis=0) for leaf in leaves])
            ),
        }
    )


def _bisect_by_principal_axis(
    vectors: np.ndarray, rows: np.ndarray, leaf_size: int
) -> list[np.ndarray]:
    """Recursively bisect rows on their vectors' principal axis until each leaf has at most `leaf_size` rows."""
    if len(rows) <= leaf_size:
        return [rows]
    centred = vectors[rows] - vectors[rows].mean(axis=0)
    order = np.argsort(centred @ np.linalg.svd(centred, full_matrices=False).Vh[0])
    halves = np.split(rows[order], [math.ceil(len(rows) / leaf_size / 2) * leaf_size])
    return [
        leaf
        for half in halves
        for leaf in _bisect_by_principal_axis(vectors, half, leaf_size)
    ]


def _order_centres_by_proximity(centres: np.ndarray) -> np.ndarray:
    """Order centres by recursively splitting on their principal axis at the largest gap near the median."""
    if len(centres) < 3:
        return centres
    centred = centres - centres.mean(axis=0)
    projections = centred @ np.linalg.svd(centred, full_matrices=False).Vh[0]
    order = np.argsort(projections)
    margin = len(centres) // 4
    split_idx = (
        margin
        + 1
        + np.diff(projections[order][margin : len(centres) - margin]).argmax()
    )
    return np.vstack(
        [
            _order_centres_by_proximity(half)
            for half in np.split(centres[order], [split_idx])
        ]
    )
