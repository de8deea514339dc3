"""Dense NumPy reference implementations of the numerical jobs, for inputs that fit in memory."""

from dataclasses import dataclass

import numpy as np

from tests.support import run_duckdb_query
from thawline.operators.joint.settings import Objective


@dataclass(frozen=True)
class Dense:
    """A dense matrix with its row and column IDs in ascending order."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, entries: list[tuple], rows: list | None = None, columns: list | None = None
    ) -> "Dense":
        """Build a matrix from (row, column, value) triples, inferring row and column IDs unless provided."""
        row_ids, column_ids, entry_values = map(np.array, zip(*entries))
        rows = np.unique(row_ids if rows is None else rows)
        columns = np.unique(column_ids if columns is None else columns)
        values = np.zeros((len(rows), len(columns)))
        values[np.searchsorted(rows, row_ids), np.searchsorted(columns, column_ids)] = (
            entry_values
        )
        return cls(rows, columns, values)


def doc_vectors(input_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Load the document IDs and their vectors, sorted by ID."""
    ids, vectors = zip(*run_duckdb_query(input_dir, "FROM doc_vectors ORDER BY doc_id"))
    return np.array(ids), np.array(vectors)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    return matrix / (np.linalg.norm(matrix, axis=1, keepdims=True) + 1e-60)


def mean_cosine(matrix: np.ndarray) -> float:
    """Return the mean cosine similarity over all pairs of distinct rows."""
    return (normalize_rows(matrix) @ normalize_rows(matrix).T)[
        np.triu_indices(len(matrix), 1)
    ].mean()


def confidence(edits: np.ndarray, objective: Objective = Objective()) -> np.ndarray:
    """Compute the confidence weight of each user-document pair from its edit count."""
    return 1 + objective.confidence_gain * np.log(
        1 + edits / objective.confidence_scale
    )


def joint_step(
    edits: np.ndarray,
    factors: tuple[np.ndarray, np.ndarray],
    prior: np.ndarray,
    batch: tuple[np.ndarray, np.ndarray],
    learning_rate: float,
    objective: Objective = Objective(),
) -> tuple[np.ndarray, np.ndarray]:
    """Run one synchronous gradient descent step on a batch of (user indices, document indices)."""
    p, q = factors
    sample_counts = np.bincount(
        np.ravel_multi_index(batch, edits.shape), minlength=edits.size
    ).reshape(edits.shape)
    loss_gradients = np.zeros(edits.shape)
    residuals = (edits[batch] > 0) - (p @ q.T)[batch]
    loss_gradients[batch] = (
        -2 * sample_counts[batch] * confidence(edits[batch], objective) * residuals
    )
    off_diagonal_gram = q.T @ q * (1 - np.eye(q.shape[1]))
    user_penalty = sample_counts.any(axis=1)[:, None] * 2 * objective.user_weight * p
    doc_penalty = sample_counts.any(axis=0)[:, None] * (
        2 * objective.prior_weight * (q - prior)
        + objective.sparsity_weight * np.sign(q)
    )
    return (
        p - learning_rate * (loss_gradients @ q + user_penalty),
        q
        - learning_rate
        * (
            loss_gradients.T @ p
            + doc_penalty
            + 4 * objective.overlap_weight * q @ off_diagonal_gram
        ),
    )


def joint_fit(edits: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit the factors with synchronous SGD, using the default settings and an independent random generator."""
    rng = np.random.default_rng(1)
    nonzero_indices = np.array(edits.nonzero())
    initial_user_factors = rng.random((len(edits), prior.shape[1]))
    factors = (
        normalize_rows(initial_user_factors - initial_user_factors.mean(axis=0)),
        prior,
    )
    for step in range(500):
        positives = nonzero_indices[
            :,
            rng.choice(
                nonzero_indices.shape[1],
                min(18_000, nonzero_indices.shape[1]),
                replace=False,
            ),
        ]
        batch = np.hstack(
            [positives, [rng.integers(size, size=2_000) for size in edits.shape]]
        )
        factors = joint_step(
            edits, factors, prior, tuple(batch), 0.001 / (1 + step // 25)
        )
    return factors
