"""Word shingle sets, MinHash signatures and exact intersection sizes."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024
_MAX_CELLS_PER_BATCH = 1 << 22


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * _ODD_MULTIPLIER
    return values ^ (values >> 29)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct `width`-word shingles in a UTF-8 text.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `width` words yields one shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, 1)
    shingles = hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * _ODD_MULTIPLIER + hashes[offset : offset + n_shingles]
    shingles = np.sort(mix64(shingles))
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def compute_minhash_tokens(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum shingle under each permutation defined by the odd 32-bit `multipliers`."""
    if len(shingles) > _SHINGLE_BATCH_SIZE * 2:
        batches = np.array_split(shingles, len(shingles) // _SHINGLE_BATCH_SIZE)
        minima = np.stack(
            [compute_minhash_tokens(batch, multipliers) for batch in batches], axis=1
        )
        return minima[
            np.arange(len(minima)),
            (minima.astype(np.uint32) * multipliers[:, None]).argmin(axis=1),
        ]
    return shingles[(shingles.astype(np.uint32) * multipliers[:, None]).argmin(axis=1)]


def overlaps(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of the sets indexed by `left` and `right`. Not valid for self-pairs."""
    set_ids = np.repeat(np.arange(len(sets)), [*map(len, sets)])
    order = np.argsort(shingles := np.concatenate(sets), kind="stable")
    shingles = shingles[order]
    set_ids = set_ids[order]
    is_duplicate = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = is_duplicate[1:] | is_duplicate[:-1]
    set_ids = set_ids[is_shared]
    col_ids = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    # Multiply the incidence matrix (sets x shared shingles) by its transpose, in batches of columns.
    counts = np.zeros((len(left), len(right)), np.int64)
    batch_size = max(_MAX_CELLS_PER_BATCH // len(sets), 1)
    for first_col in range(0, col_ids[-1] + 1 if len(col_ids) else 0, batch_size):
        start, end = np.searchsorted(col_ids, [first_col, first_col + batch_size])
        incidence = np.zeros((len(sets), col_ids[end - 1] + 1 - first_col), np.float32)
        incidence[set_ids[start:end], col_ids[start:end] - first_col] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts
