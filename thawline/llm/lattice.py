"""Locality-sensitive hashing (LSH) of unit vectors into cells of the E8 lattice.

E8 is the best known quantiser in eight dimensions. It consists of the integer points with an even sum,
plus those points shifted by one half. Each hash table projects a vector onto several random 8-dimensional
blocks and derives the cell ID from the nearest lattice point in each block.
"""

import math
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

# Per-coordinate standard deviation of the projected difference for a pair at the threshold, in lattice units.
# This gives a per-block collision probability of about 50%, which minimizes the cost of the hash tables.
_NEAR_DEVIATION = 0.16
_NUM_TRIALS = 20_000

# Per-coordinate variance of a point within its lattice cell.
_CELL_VARIANCE = 0.0717

# A cell collision requires shuffling a full vector, which costs as much as `_CELLS_PER_VECTOR` cells. Large cells
# are compared in tiles and incur that cost again for every `_STRANGERS_PER_VECTOR` vectors they contain.
_CELLS_PER_VECTOR, _STRANGERS_PER_VECTOR = 12, 512
_POINTS_PER_BATCH = 32_768

# Cell ID collisions only add candidates. IDs are sized so that one in this many vectors is affected.
_VECTORS_PER_COLLISION = 256


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with `tables` independent tables of `blocks` blocks each, and projections scaled by `scale`."""

    scale: float
    blocks: int
    tables: int
    seed: int = 0
    name_bits: int = 64

    @classmethod
    def tuned(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        unrelated: float,
        seed: int = 0,
    ) -> "LatticeHash":
        """Tune the hash so that a pair with cosine similarity `threshold` shares a cell with probability `recall`.

        The projected difference of two vectors is Gaussian regardless of the data, so the per-table collision
        probability is simulated. `unrelated` is the typical similarity of a random pair and affects only the cost.
        """
        rng = np.random.default_rng(seed)
        scale = _NEAR_DEVIATION / math.sqrt(2 - 2 * threshold)
        points = rng.uniform(0, 2, (_NUM_TRIALS, 8))
        (nearest, probe), (other_nearest, other_probe) = (
            decode_with_neighbour(sample)
            for sample in (
                points,
                points + rng.normal(0, _NEAR_DEVIATION, points.shape),
            )
        )
        matches = [
            (a == b).all(axis=1)
            for a, b in product((nearest, probe), (other_nearest, other_probe))
        ]
        p_unrelated = min(
            (2 * math.pi * ((2 - 2 * unrelated) * scale**2 + 2 * _CELL_VARIANCE)) ** -4,
            matches[0].mean(),
        )
        configs = []
        for blocks in range(1, 9):
            tables = math.ceil(
                math.log(1 - recall)
                / math.log(1 - _estimate_collision_probability(*matches, blocks))
            )
            n_cells = tables * (blocks + 1)
            false_positives = n_vectors * (blocks + 1) * p_unrelated**blocks
            shuffles_per_cell = (
                min(false_positives, 1) + false_positives / _STRANGERS_PER_VECTOR
            )
            configs.append(
                (n_cells * (1 + _CELLS_PER_VECTOR * shuffles_per_cell), blocks, tables)
            )
        _, blocks, tables = min(configs)
        n_cell_ids = n_vectors * (tables * (blocks + 1)) ** 2 * _VECTORS_PER_COLLISION
        return cls(scale, blocks, tables, seed, min(n_cell_ids.bit_length(), 64))

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell IDs: per table, its primary cell and the nearest neighbouring cell per block."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        shape = (self.tables, self.blocks, 8)
        projection = rng.normal(
            0, self.scale, (unit_vectors.shape[1], math.prod(shape))
        )
        offsets = rng.uniform(0, 2, math.prod(shape))
        weights = rng.integers(2**63, size=shape) | 1
        salts = rng.integers(2**63, size=(self.tables, 1))

        def hash_batch(batch: np.ndarray) -> np.ndarray:
            nearest_hashes, probe_hashes = (
                ((2 * points).astype(np.int64).reshape(-1, *shape) * weights).sum(
                    axis=3
                )
                for points in decode_with_neighbour(
                    (batch @ projection + offsets).reshape(-1, 8)
                )
            )
            primary_ids = nearest_hashes.sum(axis=2, keepdims=True) + salts
            return np.concatenate(
                [primary_ids, primary_ids - nearest_hashes + probe_hashes], axis=2
            ).reshape(len(batch), -1)

        batch_size = math.ceil(_POINTS_PER_BATCH / (self.tables * self.blocks))
        cell_ids = np.vstack(
            [
                hash_batch(batch)
                for batch in np.split(
                    unit_vectors, range(batch_size, len(unit_vectors), batch_size)
                )
            ]
        )
        return (cell_ids.view(np.uint64) >> (64 - self.name_bits)).view(np.int64)


def decode(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each row (Conway and Sloane, 1982)."""
    integer_points = _nearest_with_even_sum(points)
    half_integer_points = _nearest_with_even_sum(points - 0.5) + 0.5
    is_integer_closer = np.square(points - integer_points).sum(axis=1) <= np.square(
        points - half_integer_points
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integer_points, half_integer_points)


def decode_with_neighbour(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest and second-nearest lattice points to each row."""
    nearest = decode(points)
    roots = shortest_vectors()
    return (
        nearest,
        nearest
        + roots[((points - nearest).astype(np.float32) @ roots.T).argmax(axis=1)],
    )


def shortest_vectors() -> np.ndarray:
    """Return the 240 E8 root vectors, the offsets from a lattice point to its nearest neighbours."""
    axes = np.eye(8)
    integer_roots = [
        a * axes[i] + b * axes[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer_roots = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.array([*integer_roots, *half_integer_roots], np.float32)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each row. If its sum is odd, round the coordinate with the largest rounding error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        points[odd_rows, max_error_cols] > rounded[odd_rows, max_error_cols], 1, -1
    )
    return rounded


def _estimate_collision_probability(
    nearest_match, nearest_probe_match, probe_nearest_match, probe_match, blocks: int
) -> float:
    """Estimate the probability that two vectors share a cell from simulated single-block match masks."""
    p_nearest = nearest_match.mean()
    p_one_block = (
        ~nearest_match & (nearest_probe_match | probe_nearest_match | probe_match)
    ).mean()
    # If two blocks differ, each vector's probe must match the other's nearest point in one of them.
    p_two_blocks = (
        2 * nearest_probe_match.mean() * probe_nearest_match.mean()
        - (nearest_probe_match & probe_nearest_match).mean() ** 2
    )
    return (
        p_nearest**blocks
        + blocks * p_nearest ** (blocks - 1) * p_one_block
        + math.comb(blocks, 2) * p_nearest ** (blocks - 2) * p_two_blocks
    )
