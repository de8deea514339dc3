"""Top-k selection on a block of scores, for use inside tasks."""

import numpy as np

# Sorting is cheaper than pruning until a row has this many times k candidates, or this many in total.
_MAX_CANDIDATE_RATIO = 4
_SMALL_SORT_THRESHOLD = 1_000


def best_per_row(
    scores: np.ndarray,
    ids: np.ndarray,
    k: int,
    *,
    floor: np.ndarray | None = None,
    decimals: int | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's top `k` entries as (row, column, score), by descending score, then ascending `ids`.

    Entries that are -inf or below their row's `floor` are never selected. With `decimals`,
    scores are compared after rounding; only the top-k candidates are actually rounded and sorted.
    """
    tolerance = 0.0 if decimals is None else 10.0**-decimals
    cutoffs = np.full(len(scores), np.finfo(np.float64).min)
    if floor is not None:
        cutoffs = np.fmax(cutoffs, floor)
    is_candidate = scores >= cutoffs[:, None] - tolerance
    if np.count_nonzero(is_candidate) > _MAX_CANDIDATE_RATIO * k * len(scores):
        is_candidate &= (
            scores >= np.partition(scores, -k, axis=1)[:, -k, None] - tolerance
        )
    # Remaining excess candidates are mostly ties, e.g. from duplicate docs; only their lowest ids can be selected.
    for row in np.flatnonzero(
        np.count_nonzero(is_candidate, axis=1)
        > max(_MAX_CANDIDATE_RATIO * k, _SMALL_SORT_THRESHOLD)
    ):
        values = scores[row] if decimals is None else np.round(scores[row], decimals)
        tied = np.flatnonzero(values == np.partition(values, -k)[-k])
        is_candidate[row, tied[np.argsort(ids[tied], kind="stable")[k:]]] = False
    rows, columns = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
    values = scores[rows, columns]
    if decimals is not None:
        values = np.round(values, decimals) + 0.0
    selected = top_k_indices(rows, values, ids[columns], k)
    return rows[selected], columns[selected], values[selected]


def top_k_indices(
    rows: np.ndarray, values: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return each row's top `k` entry indices, by descending value, then ascending `ids`. `rows` must be sorted."""
    rank_in_row = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return np.lexsort((ids, -values, rows))[rank_in_row < k]
