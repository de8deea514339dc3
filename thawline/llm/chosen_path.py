"""Candidate generation for set similarity joins using chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

Each node samples a few MinHash positions and assigns each of its sets to one child per position,
keyed by the set's token at that position. Similar sets share most tokens, so they tend to collide
along some path, while dissimilar sets are separated. Small nodes are compared exhaustively. A dense
node, whose sets are all similar, would never become small, so it is emitted as one candidate group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    substring,
    xxhash64,
)

from thawline.functions.arrow import run_starts, align_batches_to_groups
from thawline.llm.components import label_connected_components
from thawline.llm.shingles import mix64
from thawline.llm.tiles import repartition_and_sort
from thawline.operators.joins import join_by_key
from thawline.sources.scratch import materialize

# Number of MinHash positions in a sketch. Each position stores one byte of its token.
SKETCH_SIZE = 128

# Expected number of children shared by a pair at the threshold. Above 1, the pair's collision
# probability does not decay to zero with depth.
_PAIR_BRANCHING_FACTOR = 1.1
_DENSITY_SAMPLE_SIZE = 16


@dataclass(frozen=True)
class ChosenPathForest:
    """Tree parameters for a join. A pair at exactly `threshold` is found with probability at least `recall`.

    Nodes of at most `leaf_size` sets are compared exhaustively. Nodes of at most `task_size` sets are
    fully expanded within a single task; larger nodes are split across the cluster.
    """

    threshold: float
    recall: float = 0.999
    leaf_size: int = 128
    task_size: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and 2 <= self.leaf_size <= self.task_size
        ):
            raise ValueError(
                "need 0.5 <= threshold <= 1, 0 < recall < 1 and 2 <= leaf_size <= task_size"
            )

    @property
    def fan_out(self) -> float:
        """The mean number of positions sampled per node."""
        return _PAIR_BRANCHING_FACTOR / self.threshold

    @property
    def n_trees(self) -> int:
        """The number of trees needed to reach `recall`. Each first splits all sets on one full MinHash token."""
        int_part, frac_part = divmod(self.fan_out, 1)
        miss_prob = 1 - self.threshold
        for _ in range(200):
            miss_prob = (
                1
                - self.threshold
                + self.threshold
                * miss_prob**int_part
                * (1 - frac_part + frac_part * miss_prob)
            )
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching sketch positions for a candidate pair. The recall loss is negligible."""
        match_prob = self.threshold
        tolerance = (1 - self.recall) / 1000
        pmf = (
            math.comb(SKETCH_SIZE, k)
            * match_prob**k
            * (1 - match_prob) ** (SKETCH_SIZE - k)
            for k in range(SKETCH_SIZE)
        )
        return sum(cumulative_prob <= tolerance for cumulative_prob in accumulate(pmf))


def find_candidate_groups(sets: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return candidate group members (`group`, `id`, `weight`) for rows of (`id`, `weight`, `roots`, `sketch`).

    `roots` holds one MinHash token per tree. Every candidate pair shares at least one group. Groups are
    keyed by their smallest id, so matching groups found by several trees are merged.
    """
    root_nodes = sets.select("id", posexplode("roots")).select(
        "id", xxhash64("pos", "col").alias("node")
    )
    sizes = materialize(_find_shared_nodes(root_nodes))
    nodes = join_by_key(
        join_by_key(root_nodes, sizes, "node"), sets.drop("roots"), "id"
    )
    is_large = col("size") > forest.task_size
    small_nodes_by_level = []
    dense_groups = []
    while not sizes.filter(is_large).isEmpty():
        nodes = materialize(nodes)
        small_nodes_by_level.append(nodes.filter(~is_large))
        large_nodes = join_by_key(
            nodes.filter(is_large),
            materialize(_estimate_density(nodes.filter(is_large), forest)),
            "node",
        )
        dense_groups.append(large_nodes.filter("dense").select("group", "id", "weight"))
        children = _branch_nodes(large_nodes.filter(~col("dense")), forest)
        sizes = materialize(_find_shared_nodes(children))
        nodes = join_by_key(children, sizes, "node")

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "node"):
            yield _expand_subtrees(batch, forest)

    small_nodes = reduce(DataFrame.unionByName, [*small_nodes_by_level, nodes]).drop(
        "size"
    )
    subtree_groups = repartition_and_sort(small_nodes, "node").mapInArrow(
        expand_partition, "group long, id long, weight long"
    )
    return reduce(DataFrame.unionByName, [subtree_groups, *dense_groups]).distinct()


def _find_shared_nodes(assignments: DataFrame) -> DataFrame:
    return (
        assignments.groupBy("node")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )


def _estimate_density(nodes: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return each node's smallest id as `group`, and a `dense` flag estimated from a few random pairs of its sets."""
    sample_exprs = (
        min_by("sketch", xxhash64("node", "id", lit(i)))
        for i in range(_DENSITY_SAMPLE_SIZE)
    )
    sampled = nodes.groupBy("node").agg(
        F.min("id").alias("group"), concat(*sample_exprs).alias("sample")
    )

    def matches_next_sketch(position: Column) -> Column:
        return substring("sample", position, 1) == substring(
            "sample", position + SKETCH_SIZE, 1
        )

    n_matches = size(
        F.filter(
            sequence(lit(1), lit((_DENSITY_SAMPLE_SIZE - 1) * SKETCH_SIZE)),
            matches_next_sketch,
        )
    )
    return sampled.select(
        "node",
        "group",
        (n_matches >= (_DENSITY_SAMPLE_SIZE - 1) * forest.least_agreement).alias(
            "dense"
        ),
    )


def _branch_nodes(nodes: DataFrame, forest: ChosenPathForest) -> DataFrame:
    n_branches = floor(forest.fan_out + pmod(xxhash64("node"), 2**20) / 2**20)
    branches = nodes.withColumn("choice", explode(sequence(lit(1), n_branches)))
    token = substring(
        "sketch", pmod(xxhash64("node", "choice"), SKETCH_SIZE).cast("int") + 1, 1
    )
    return branches.select(
        xxhash64("node", "choice", token).alias("node"), "id", "weight", "sketch"
    )


def _expand_subtrees(batch: pa.RecordBatch, forest: ChosenPathForest) -> pa.RecordBatch:
    """Expand the subtrees of all nodes in a batch breadth-first and return their candidate groups."""
    batch = batch.sort_by("id")
    min_matches = forest.least_agreement
    ids = batch["id"]
    sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(
        -1, SKETCH_SIZE
    )
    nodes = batch["node"].to_numpy().view(np.uint64)
    rows = np.arange(len(batch))
    memberships = []
    while len(rows):
        order = np.lexsort((rows, nodes))
        nodes, rows = nodes[order], rows[order]
        starts = run_starts(nodes)
        sizes = np.diff(starts, append=len(rows))
        shuffled = rows[
            np.lexsort((mix64(nodes + ids.to_numpy().view(np.uint64)[rows]), nodes))
        ]
        match_counts = _count_sketch_matches(sketches, shuffled, np.roll(shuffled, 1))
        match_counts[starts] = 0
        is_leaf = np.repeat(sizes <= forest.leaf_size, sizes)
        is_dense = (
            np.repeat(
                np.add.reduceat(match_counts, starts) >= min_matches * (sizes - 1),
                sizes,
            )
            & ~is_leaf
        )

        memberships.append(
            np.stack([np.repeat(rows[starts], sizes), rows])[:, is_dense]
        )
        memberships.append(
            _compare_leaves(nodes[is_leaf], rows[is_leaf], sketches, min_matches)
        )
        nodes, rows = _compute_child_nodes(
            nodes[~is_leaf & ~is_dense],
            rows[~is_leaf & ~is_dense],
            sketches,
            forest.fan_out,
        )
    group_rows, member_rows = np.divmod(
        np.unique(np.dot([len(batch), 1], np.hstack(memberships))), len(batch)
    )
    return pa.record_batch(
        {
            "group": ids.take(group_rows),
            "id": ids.take(member_rows),
            "weight": batch["weight"].take(member_rows),
        }
    )


def _compare_leaves(
    nodes: np.ndarray, rows: np.ndarray, sketches: np.ndarray, min_matches: int
) -> np.ndarray:
    """Compare all sketch pairs within each node. Return (first row, row) for the rows of each connected component."""
    positions = np.arange(len(rows))
    edges = [np.empty((2, 0), np.intp)]
    offset = 0
    while len(positions):
        offset += 1
        positions = positions[positions + offset < len(rows)]
        positions = positions[nodes[positions + offset] == nodes[positions]]
        matched = positions[
            _count_sketch_matches(sketches, rows[positions], rows[positions + offset])
            >= min_matches
        ]
        edges.append(np.stack([matched, matched + offset]))
    edges = np.hstack(edges)
    endpoints = np.flatnonzero(np.bincount(edges.ravel()))
    return rows[
        np.stack([label_connected_components(len(rows), *edges)[endpoints], endpoints])
    ]


def _compute_child_nodes(
    nodes: np.ndarray, rows: np.ndarray, sketches: np.ndarray, fan_out: float
) -> tuple[np.ndarray, ...]:
    n_branches = (fan_out + mix64(nodes) / 2.0**64).astype(np.intp)
    branch_numbers = (
        np.arange(n_branches.sum())
        - np.repeat(n_branches.cumsum() - n_branches, n_branches)
        + 1
    )
    paths = mix64(np.repeat(nodes, n_branches) + branch_numbers.astype(np.uint64))
    rows = np.repeat(rows, n_branches)
    return mix64(paths + sketches[rows, paths % SKETCH_SIZE]), rows


def _count_sketch_matches(
    sketches: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(
        (sketches[left_rows] == sketches[right_rows]).view(np.uint64)
    ).sum(axis=1, dtype=np.int64)
