"""Exact top-k inner product search within a tile, using cheap upper bounds to prune pairs before scoring.

In any orthonormal basis, an inner product is at most that of the leading coordinates plus the product of the
residual norms. The basis is chosen per tile, so few leading coordinates are needed when users answered few
questions or the docs' later topics have little weight. The bounds take one float32 matrix multiplication and
include a rounding margin. The remaining candidates are scored in float64, so the result is exact.
"""

import math

import numpy as np

from thawline.functions.arrow import run_starts
from thawline.functions.selection import best_per_row, top_k_indices
from thawline.functions.vectors import SCORE_DECIMALS

Pairs = tuple[np.ndarray, np.ndarray]
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]

# Coordinates are dropped until the product of the typical residual norms reaches this fraction of a typical score.
_BOUND_TOLERANCE = 0.01
# Scoring one pair individually costs as much as scoring this many in a dense matrix multiplication.
_PAIR_COST = 24
_GROUP_DOCS, _GROUPS_PER_PLACE = 32, 4
_BOUNDS_AT_ONCE, _PAIRS_AT_ONCE = 2_000_000, 1_024


def best_products(
    users: np.ndarray, docs: np.ndarray, k: int, floors: np.ndarray, banned: Pairs
) -> ScoredPairs:
    """Return (user index, doc index, rounded score) for each user's top `k` docs. Ties go to the lower doc index.

    `floors` holds each user's minimum score, or NaN for none. `banned` pairs are excluded and must be sorted by user.
    """
    upper_bounds = (
        ScoreUpperBounds(users, docs, k) if len(docs) >= _PAIR_COST * k else None
    )
    results = []
    batch_size = max(1, _BOUNDS_AT_ONCE // len(docs))
    for start in range(0, len(users), batch_size):
        rows = np.arange(start, min(start + batch_size, len(users)))
        excluded = tuple(
            side[slice(*np.searchsorted(banned[0], [start, start + batch_size]))]
            for side in banned
        )
        if upper_bounds is not None:
            pairs, rows = upper_bounds.in_reach(rows, floors[rows], excluded)
            results.append(_top_k_from_pairs(users, docs, k, floors, pairs))
        if len(rows):
            results.append(_top_k_from_rows(users, docs, k, floors, rows, excluded))
    return tuple(map(np.concatenate, zip(*results)))


def top_k_probed_products(
    users: np.ndarray,
    docs: np.ndarray,
    k: int,
    floors: np.ndarray,
    banned: Pairs,
    probes: np.ndarray,
    clusters: np.ndarray,
) -> ScoredPairs:
    """Run `best_products` on each user's probed clusters, given as a packed bitmask per user in `probes`.

    `clusters` holds each doc's cluster id. Clusters are scored sequentially, and each raises its users' minimum
    scores for the remaining clusters.
    """
    order = np.argsort(clusters, kind="stable")
    banned_order = np.argsort(clusters[banned[1]], kind="stable")
    banned_clusters = clusters[banned[1][banned_order]]
    floors, top_scores = floors.copy(), np.full((len(users), k), -np.inf)
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]

    def merge_top_k() -> ScoredPairs:
        candidates = (
            [field[~(result[2] < floors[result[0]])] for field in result]
            for result in results
        )
        rows, columns, scores = map(np.concatenate, zip(*candidates))
        row_order = np.argsort(rows, kind="stable")
        selected = row_order[
            top_k_indices(rows[row_order], scores[row_order], columns[row_order], k)
        ]
        return rows[selected], columns[selected], scores[selected]

    for doc_idx in np.split(order, run_starts(clusters[order])[1:]):
        cluster = int(clusters[doc_idx[0]])
        user_idx = np.flatnonzero(
            probe_mask := probes[:, cluster // 8] & (128 >> cluster % 8) != 0
        )
        if not len(user_idx):
            continue
        excluded = banned_order[
            slice(*np.searchsorted(banned_clusters, [cluster, cluster + 1]))
        ]
        excluded = excluded[probe_mask[banned[0][excluded]]]
        excluded = np.searchsorted(user_idx, banned[0][excluded]), np.searchsorted(
            doc_idx, banned[1][excluded]
        )
        rows, columns, scores = best_products(
            users[user_idx], docs[doc_idx], k, floors[user_idx], excluded
        )
        results.append((user_idx[rows], doc_idx[columns], scores))

        starts = run_starts(rows)
        updated_users = user_idx[rows[starts]]
        new_scores = np.full((len(starts), k), -np.inf)
        new_scores[np.arange(k) < np.diff(starts, append=len(rows))[:, None]] = scores
        top_scores[updated_users] = np.partition(
            np.hstack([top_scores[updated_users], new_scores]), k, axis=1
        )[:, k:]
        floors[updated_users] = np.fmax(
            floors[updated_users], top_scores[updated_users, 0]
        )
        if sum(len(result[0]) for result in results) > 2 * top_scores.size:
            results = [merge_top_k()]
    return merge_top_k()


class ScoreUpperBounds:
    """Upper bounds on a tile's scores. Users are L2-normalized, and docs are divided by the largest doc norm.

    Docs are assigned to groups round-robin. A group's maximum bound determines whether it can be pruned, and the
    k-th best group provides a minimum score for users who have none yet.
    """

    def __init__(self, users: np.ndarray, docs: np.ndarray, k: int) -> None:
        user_norms = np.linalg.norm(users, axis=1)
        doc_norms = np.linalg.norm(docs, axis=1)
        user_scales = np.where(user_norms > 0, user_norms, 1)
        doc_scale = doc_norms.max() or 1
        users = users / user_scales[:, None]
        docs = docs / doc_scale
        axes, self.n_leading = _compute_principal_axes(users, docs)
        margins = (
            (self.n_leading + 8)
            * np.finfo(np.float32).eps
            * (doc_norms / doc_scale + 1e-20)
        )

        self._k = k
        self._n_docs = len(docs)
        self._scales = user_scales * doc_scale
        self._group_docs = int(
            np.clip(len(docs) // (_GROUPS_PER_PLACE * k), 1, _GROUP_DOCS)
        )
        self._n_groups = math.ceil(len(docs) / self._group_docs)
        self._users = _build_bound_vectors(
            users @ axes, self.n_leading, np.ones(len(users))
        )
        self._docs = np.zeros(
            (self.n_leading + 2, self._group_docs * self._n_groups), np.float32
        )
        self._docs[:, : len(docs)] = _build_bound_vectors(
            docs @ axes, self.n_leading, margins
        ).T
        # The residual and rounding terms can be negative, so a score is at most twice their maximum below its bound.
        self._doubts = 2 * self._docs[-2:].reshape(2, -1, self._n_groups).max(axis=1)

    def in_reach(
        self, rows: np.ndarray, floors: np.ndarray, banned: Pairs
    ) -> tuple[Pairs, np.ndarray]:
        """Return candidate pairs for a contiguous user range and, separately, the users with too many candidates."""
        bounds = self._users[rows] @ self._docs
        bounds[:, self._n_docs :] = bounds[banned[0] - rows[0], banned[1]] = -np.inf
        bounds = bounds.reshape(len(rows), self._group_docs, self._n_groups)
        group_max = bounds.max(axis=1)

        lower_bounds = np.partition(
            group_max - self._users[rows, -2:] @ self._doubts, -self._k, axis=1
        )[:, -self._k]
        scales = self._scales[rows]
        cutoffs = (
            np.fmax(lower_bounds, floors / scales) - 2 * 10.0**-SCORE_DECIMALS / scales
        )
        # Scaled scores are never below -1, so clamping only serves to exclude the banned pairs.
        cutoffs = np.maximum(cutoffs, -2)[:, None]
        is_candidate = group_max >= cutoffs
        needs_full_scan = np.count_nonzero(is_candidate, axis=1) > max(
            self._n_groups // 2, self._k
        )

        row_idx, groups = np.divmod(
            np.flatnonzero(is_candidate & ~needs_full_scan[:, None]), self._n_groups
        )
        hits, members = np.divmod(
            np.flatnonzero(bounds[row_idx, :, groups] >= cutoffs[row_idx]),
            self._group_docs,
        )
        return (rows[row_idx[hits]], members * self._n_groups + groups[hits]), rows[
            needs_full_scan
        ]


def _compute_principal_axes(
    users: np.ndarray, docs: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the user or doc principal axes, whichever give a tight bound with fewer axes, and the number needed."""
    moments = [side.T @ side / len(side) for side in (users, docs)]
    tolerance = _BOUND_TOLERANCE**2 * np.vdot(*moments)
    candidates = []
    for axes in (np.linalg.eigh(moment).eigenvectors for moment in moments):
        user_residuals, doc_residuals = (
            np.diag(axes.T @ moment @ axes).cumsum() for moment in moments
        )
        candidates.append(
            (
                axes[:, ::-1].copy(),
                int(np.count_nonzero(user_residuals * doc_residuals > tolerance)),
            )
        )
    return min(candidates, key=lambda candidate: candidate[1])


def _build_bound_vectors(
    rotated: np.ndarray, n_leading: int, margins: np.ndarray
) -> np.ndarray:
    residual_norms = np.linalg.norm(rotated[:, n_leading:], axis=1)
    return np.column_stack([rotated[:, :n_leading], residual_norms, margins]).astype(
        np.float32
    )


def _top_k_from_pairs(
    users: np.ndarray, docs: np.ndarray, k: int, floors: np.ndarray, pairs: Pairs
) -> ScoredPairs:
    rows, columns = np.divmod(np.sort(pairs[0] * len(docs) + pairs[1]), len(docs))
    scores = np.zeros(len(rows))
    for start in range(0, len(rows), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        scores[batch] += np.round(
            np.vecdot(users.take(rows[batch], 0), docs.take(columns[batch], 0)),
            SCORE_DECIMALS,
        )
    eligible = np.flatnonzero(~(scores < floors[rows]))
    selected = eligible[
        top_k_indices(rows[eligible], scores[eligible], columns[eligible], k)
    ]
    return rows[selected], columns[selected], scores[selected]


def _top_k_from_rows(
    users: np.ndarray,
    docs: np.ndarray,
    k: int,
    floors: np.ndarray,
    rows: np.ndarray,
    banned: Pairs,
) -> ScoredPairs:
    scores = users[rows] @ docs.T
    in_rows = np.isin(banned[0], rows)
    scores[np.searchsorted(rows, banned[0][in_rows]), banned[1][in_rows]] = -np.inf
    row_idx, columns, best = best_per_row(
        scores, np.arange(len(docs)), k, floor=floors[rows], decimals=SCORE_DECIMALS
    )
    is_eligible = ~(best < floors[rows[row_idx]])
    return rows[row_idx[is_eligible]], columns[is_eligible], best[is_eligible]
