"""Tests for upper-bound pruning within a tile, checked against brute-force scoring."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from thawline.functions.screening import ScoreUpperBounds, best_products

NO_EXCLUSIONS = np.zeros(0, int), np.zeros(0, int)
VECTOR_DISTRIBUTIONS = {
    "even": lambda vectors, rng: vectors,
    "fading topics": lambda vectors, rng: vectors * 0.4 ** np.arange(vectors.shape[1]),
    "few topics": lambda vectors, rng: vectors * (np.arange(vectors.shape[1]) % 3 == 0),
    "ties": lambda vectors, rng: vectors.round(),
    "a third copied": lambda vectors, rng: np.where(
        rng.random((len(vectors), 1)) < 1 / 3, vectors[0], vectors
    ),
    "equal in single precision": lambda vectors, rng: vectors[0] + vectors * 1e-8,
    "all lengths": lambda vectors, rng: vectors
    * 10.0 ** rng.integers(-60, 2, (len(vectors), 1)),
    "positive": lambda vectors, rng: abs(vectors),
    "negative": lambda vectors, rng: -abs(vectors),
    "zero": lambda vectors, rng: vectors * 0,
}


def brute_force_top_k(scores, k, min_scores):
    top_k_by_user = enumerate(np.argsort(-scores, kind="stable")[:, :k].tolist())
    rows = [
        (user, doc, scores[user, doc]) for user, docs in top_k_by_user for doc in docs
    ]
    return sorted(
        row for row in rows if row[2] > -np.inf and not row[2] < min_scores[row[0]]
    )


@settings(deadline=None, max_examples=600, derandomize=True)
@given(
    shapes=st.tuples(*[st.sampled_from(list(VECTOR_DISTRIBUTIONS))] * 2),
    n_docs=st.sampled_from([1, 24, 97, 1_500]),
    dims=st.sampled_from([1, 3, 20]),
    k=st.sampled_from([1, 4, 30]),
    seed=st.integers(0, 1_000),
)
def test_top_k_matches_brute_force_with_thresholds_and_exclusions(
    shapes, n_docs, dims, k, seed
):
    rng = np.random.default_rng(seed)
    users, docs = (
        VECTOR_DISTRIBUTIONS[shape](rng.normal(size=(n, dims)), rng)
        for shape, n in zip(shapes, (12, n_docs))
    )
    scores = (users @ docs.T).round(9)
    min_scores = np.where(
        np.arange(12) % 3, np.nan, np.sort(scores)[:, -min(3, n_docs)]
    )
    exclusions = np.nonzero(
        rng.random(scores.shape) < np.resize([0, 0.2, 0.99, 1], 12)[:, None]
    )
    scores[exclusions] = -np.inf
    assert sorted(
        zip(*best_products(users, docs, k, min_scores, exclusions))
    ) == brute_force_top_k(scores, k, min_scores)


def test_exclusions_and_thresholds_stay_aligned_with_users_in_large_tile():
    rng = np.random.default_rng(0)
    users = rng.normal(size=(2_500, 6)).round(2)
    docs = rng.normal(size=(2_001, 6)).round(2)
    users[::50] = 0
    scores = (users @ docs.T).round(9)
    min_scores = np.resize([np.nan, 0, 7], len(users))
    exclusions = np.nonzero(rng.random(scores.shape) < 0.1)
    scores[exclusions] = -np.inf
    assert sorted(
        zip(*best_products(users, docs, 5, min_scores, exclusions))
    ) == brute_force_top_k(scores, 5, min_scores)


@pytest.mark.parametrize(
    ("user_shape", "doc_shape", "most_leading"),
    [("even", "even", 48), ("few topics", "even", 16), ("even", "fading topics", 8)],
)
def test_pruning_uses_few_leading_dimensions_and_keeps_about_k_candidates(
    user_shape, doc_shape, most_leading
):
    rng, k = np.random.default_rng(1), 20
    rotation = np.linalg.qr(rng.normal(size=(48, 48))).Q
    users = VECTOR_DISTRIBUTIONS[user_shape](rng.normal(size=(200, 48)), rng) @ rotation
    docs = VECTOR_DISTRIBUTIONS[doc_shape](rng.normal(size=(8_000, 48)), rng) @ rotation
    bounds = ScoreUpperBounds(users, docs, k)
    (rows, _), overflow_users = bounds.in_reach(
        np.arange(200), np.full(200, np.nan), NO_EXCLUSIONS
    )
    assert bounds.n_leading <= most_leading and not len(overflow_users)
    assert np.bincount(rows).min() >= k and len(rows) < 2 * k * len(users)
