"""Cluster docs by cosine similarity. Used by both the exact and the approximate search."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, exists

from thawline.functions.arrow import to_matrix
from thawline.functions.hashing import random_bits
from thawline.functions.selection import best_per_row
from thawline.functions.vectors import NORM_EPSILON
from thawline.operators.factors import sum_over_batches

_KMEANS_ITERATIONS = 3
_MAX_SCORES_PER_CHUNK = 2_000_000


def cluster_directions(docs: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    """Fit up to `n_clusters` unit-norm centres with a few iterations of spherical k-means over all docs."""
    initial_centres = [
        row.vec
        for row in sample_nonzero_vectors(docs, "doc_id", n_clusters, seed).collect()
    ]
    if not initial_centres:
        return np.zeros((0, 0))
    centres = l2_normalize_rows(np.array(initial_centres))

    def sum_by_cluster(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = l2_normalize_rows(to_matrix(batch["vec"], centres.shape[1]))
        sums = np.zeros_like(centres)
        np.add.at(
            sums, find_nearest_centres(unit_vectors, centres, 1).ravel(), unit_vectors
        )
        return sums

    for _ in range(_KMEANS_ITERATIONS):
        sums = sum_over_batches(docs.select("vec"), sum_by_cluster, centres.shape)
        centres = np.where(
            sums.any(axis=1, keepdims=True), l2_normalize_rows(sums), centres
        )
    return centres


def sample_nonzero_vectors(
    factors: DataFrame, key: str, size: int, seed: int
) -> DataFrame:
    """Randomly sample up to `size` rows with a nonzero vector."""
    nonzero = factors.filter(exists("vec", lambda weight: weight != 0))
    return nonzero.orderBy(random_bits(seed, "sample", key), key).limit(size)


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows stay zero."""
    return vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + NORM_EPSILON)


def split_into_chunks(rows: np.ndarray, scores_per_row: int) -> list[np.ndarray]:
    """Split rows into contiguous chunks whose scores fit in memory."""
    return np.array_split(
        rows, min(len(rows) * scores_per_row // _MAX_SCORES_PER_CHUNK + 1, len(rows))
    )


def find_nearest_centres(
    vectors: np.ndarray, centres: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's top `k` centres by dot product, highest first."""
    centre_ids = np.arange(len(centres))
    score_chunks = (
        chunk @ centres.T for chunk in split_into_chunks(vectors, len(centres))
    )
    nearest = [
        scores.argmax(axis=1) if k == 1 else best_per_row(scores, centre_ids, k)[1]
        for scores in score_chunks
    ]
    return np.concatenate(nearest).reshape(-1, k)


def nearest_clusters(centres: np.ndarray, k: int) -> Column:
    """Apply `find_nearest_centres` to the `vec` column."""

    @arrow_udf("array<long>")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        clusters = find_nearest_centres(
            to_matrix(vectors, centres.shape[1]), centres, k
        )
        return pa.ListArray.from_arrays(
            np.arange(0, clusters.size + 1, k, dtype=np.int32), clusters.ravel()
        )

    return find_nearest("vec")
