"""Exact top-k docs per user by inner product, without materializing the user-doc cross join.

Docs are partitioned into blocks, and the users searching a block are hashed into buckets called lanes.
A task multiplies one lane by one block (a tile) and returns only the top k per user. Each user searches
the blocks in rounds (waves), starting with those best aligned with their vector. After each wave, their
k-th best score becomes a threshold (`floor`): later tiles return only scores that reach it, and blocks
whose norm and angle bounds rule that out are pruned. Within a tile, a tighter per-pair bound leaves
about k docs per user to be scored in full.

Each user-block pair yields one row with its top-k list. Only the final lists are exploded to one row per doc.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    arrays_zip,
    col,
    collect_set,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from thawline import defaults
from thawline.functions.arrow import (
    unpack_vectors,
    run_starts,
    to_ordered_matrix,
    to_padded_matrix,
)
from thawline.functions.screening import (
    ScoredPairs,
    top_k_probed_products,
    best_products,
)
from thawline.functions.selection import top_k_indices
from thawline.functions.vectors import array_literal
from thawline.functions.workers import enable_arrow_memory_release
from thawline.operators.cones import build_cone_index
from thawline.operators.directions import cluster_directions
from thawline.operators.factors import get_vector_size
from thawline.operators.joins import join_by_key
from thawline.session import run_concurrently, get_max_tasks
from thawline.sources.scratch import LoopState, materialize

_TOP_CANDIDATE_BLOCKS = 8
_MIN_USERS_PER_REPLICA = 64
_MAX_TILE_RESULTS = 4_000_000
_COPIES_PER_TASK = 1_000_000
_MERGE_BATCH_SIZE = 250_000

# Repartitioning the docs shuffles one extra copy, which only pays off with at least this many replicas.
_MIN_SPREAD_REPLICAS = 8


@dataclass(frozen=True)
class TilingConfig:
    """Maximum docs and users per tile, and the target minimum number of docs per cluster."""

    block_docs: int = 32_768
    lane_users: int = 32_768
    cluster_docs: int = 256


def top_docs(
    users: DataFrame,
    docs: DataFrame,
    k: int,
    *,
    excluded: DataFrame | None = None,
    keys: Sequence[str] = ("user_id",),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top `k` docs for each row of `users` as (`keys`, `pos`, `doc_id`, `score`).

    Scores are rounded, and ties are broken by ascending doc id. A user vector shorter than the doc vectors
    is scored against their leading topics. The (`user_id`, `doc_id`) pairs in `excluded` are removed before ranking.
    """
    materialized_users, blocks = run_concurrently(
        users.sparkSession,
        lambda: materialize(users.select(*keys, "vec")),
        lambda: DocBlocks.exact(docs, tiling),
    )
    return blocks.search(materialized_users, k, excluded=excluded, keys=keys)


@dataclass(frozen=True)
class DocBlocks:
    """A block index of `docs` (`block`, `doc_id`, `vec`), with the `waves` in which users search the blocks.

    Each wave is an array of block ids, computed from the user's row, their current score threshold
    (`floor`) and their `route`, which is computed once. A user must not search the same block twice.

    `probes` is an optional per-user cluster bitmask: only docs whose `cluster` bit is set are scored.
    """

    docs: DataFrame
    waves: Sequence[Column]
    tiling: TilingConfig
    route: Column | None = None
    probes: Column | None = None

    @classmethod
    def exact(
        cls, docs: DataFrame, tiling: TilingConfig = TilingConfig()
    ) -> "DocBlocks":
        """Build the blocks and waves for exact search. The index can be reused across searches."""
        docs = docs.select("doc_id", "vec")
        n_docs = docs.count()
        if n_docs <= tiling.block_docs:
            return cls(
                docs.withColumn("block", lit(0)),
                [array_literal(range(min(n_docs, 1)), "int")],
                tiling,
            )
        n_clusters = min(math.ceil(n_docs / tiling.cluster_docs), math.isqrt(n_docs))
        centroids = cluster_directions(docs, n_clusters, defaults.SEED)
        centroids = centroids if len(centroids) else np.eye(1, get_vector_size(docs))
        blocks, cones = build_cone_index(docs, centroids, tiling.block_docs)
        waves = [
            F.slice("route", 1, 1),
            array_intersect(
                F.slice("route", 2, _TOP_CANDIDATE_BLOCKS), cones.in_reach()
            ),
        ]
        if n_docs > _TOP_CANDIDATE_BLOCKS * tiling.block_docs:
            waves.append(array_except(cones.in_reach(), "route"))
        return cls(blocks, waves, tiling, cones.most_promising(_TOP_CANDIDATE_BLOCKS))

    def search(
        self,
        users: DataFrame,
        k: int,
        *,
        excluded: DataFrame | None = None,
        keys: Sequence[str] = ("user_id",),
    ) -> DataFrame:
        """Return the top `k` docs from each user's candidate blocks, as in `top_docs`. Pass materialized `users`."""
        if k < 1:
            raise ValueError(f"a list needs at least one place, not {k}")
        keys, exclusions = list(keys), (
            None if excluded is None else self._bans(excluded)
        )

        def score_wave(
            users_with_floor: DataFrame, wave: Column, has_tight_floor: bool = False
        ) -> DataFrame:
            wave_users = users_with_floor.withColumn("wave", wave)
            wave_users = (
                wave_users if self.route is None else wave_state.replace(wave_users)
            )
            return _score_candidate_blocks(
                wave_users, self, exclusions, k, keys, has_tight_floor
            )

        def merge_top_k(candidates: DataFrame) -> DataFrame:
            partitioned = candidates.repartition(*keys).sortWithinPartitions(*keys)
            return partitioned.mapInArrow(
                lambda batches: _merge_top_k_lists(batches, k, keys), candidates.schema
            )

        if self.route is not None:
            users = materialize(users.withColumn("route", self.route))
        top_k_state = LoopState(users.sparkSession, frees_shuffles=len(self.waves) > 1)
        wave_state = LoopState(users.sparkSession)
        no_floor = {
            "floor": lit(None).cast("double"),
            "floor_doc": lit(None).cast("long"),
        }
        top_k = merge_top_k(score_wave(users.withColumns(no_floor), self.waves[0]))
        for wave_idx, wave in enumerate(self.waves[1:], 1):
            top_k = top_k_state.replace(top_k)
            floors = top_k.select(
                *keys,
                get("scores", k - 1).alias("floor"),
                get("doc_ids", k - 1).alias("floor_doc"),
            )
            top_k = merge_top_k(
                score_wave(
                    users.join(floors, keys, "left"), wave, wave_idx > 1
                ).unionByName(top_k)
            )
        ranked = top_k.select(
            *keys, posexplode(arrays_zip("doc_ids", "scores")).alias("pos", "place")
        )
        return ranked.select(*keys, col("pos") + 1, "place.*").toDF(
            *keys, "pos", "doc_id", "score"
        )

    def _bans(self, excluded: DataFrame) -> DataFrame:
        """Collect the excluded docs per user and block, so that each list is bounded by the block size."""
        with_block = join_by_key(
            excluded.select("user_id", "doc_id"),
            self.docs.select("doc_id", "block"),
            "doc_id",
        )
        exclusions = with_block.groupBy("user_id", "block").agg(
            collect_set("doc_id").alias("banned")
        )
        return materialize(exclusions) if len(self.waves) > 1 else exclusions


def _score_candidate_blocks(
    users: DataFrame,
    index: DocBlocks,
    exclusions: DataFrame | None,
    k: int,
    keys: list[str],
    has_tight_floor: bool = False,
) -> DataFrame:
    """Return a top-k list for each block in each user's `wave`. A block's lane count scales with its user count.

    Each lane requires a replica of its block. With `has_tight_floor`, the top candidate blocks have already
    raised the score threshold, so few docs pass it. Lanes then need no capacity for `k` results per user,
    and only the tiling limits their size.
    """
    spark, tiling = users.sparkSession, index.tiling
    user_counts = dict(
        users.select(explode("wave").alias("block")).groupBy("block").count().collect()
    )
    n_queries = sum(user_counts.values())
    users_per_core = max(
        _MIN_USERS_PER_REPLICA,
        math.ceil(n_queries / spark.sparkContext.defaultParallelism),
    )
    users_per_lane = min(
        users_per_core,
        tiling.lane_users,
        math.inf if has_tight_floor else math.ceil(_MAX_TILE_RESULTS / k),
    )
    lane_counts = [
        math.ceil(user_counts.get(block, 0) / users_per_lane)
        for block in range(max(user_counts, default=0) + 1)
    ]
    n_lanes = get(array_literal(lane_counts, "long"), "block")
    first_tile = get(array_literal(np.cumsum([0, *lane_counts]), "long"), "block")

    user_cols, doc_cols = (
        ([], [])
        if index.probes is None
        else ([index.probes.alias("probes")], ["cluster"])
    )
    queries = _spread(users, n_queries).select(
        *keys, "vec", "floor", "floor_doc", *user_cols, explode("wave").alias("block")
    )
    if exclusions is not None:
        # Send exclusions to their tile as separate rows. A join would shuffle every query vector again.
        queries = queries.unionByName(
            exclusions.filter(n_lanes > 0), allowMissingColumns=True
        )
    lane = pmod(xxhash64(*(keys if exclusions is None else ["user_id"])), n_lanes)
    queries = queries.withColumn("tile", first_tile + lane)
    docs = index.docs.filter(n_lanes > 0)
    if max(lane_counts) >= _MIN_SPREAD_REPLICAS:
        docs = _spread(docs, n_queries // users_per_lane * tiling.block_docs)
    doc_replicas = docs.select(
        "doc_id",
        "vec",
        *doc_cols,
        explode(sequence(first_tile, first_tile + n_lanes - 1)).alias("tile"),
    )

    # Tiles are small but compute-heavy, so assign them to tasks round-robin rather than by size in bytes.
    n_tasks = max(1, min(math.ceil(n_queries / users_per_lane), get_max_tasks(spark)))
    task = pmod("tile", lit(n_tasks)).cast("int")
    left, right = (
        df.withColumn("task", task)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
        for df in (queries, doc_replicas)
    )
    schema = f"{queries.select(keys).schema.toDDL()}, doc_ids array<long>, scores array<double>"
    return left.cogroup(right).applyInArrow(
        lambda lane, block: _score_tile(lane, block, k, keys), schema
    )


def _spread(rows: DataFrame, n_output_rows: int) -> DataFrame:
    """Repartition `rows` ahead of a large explode so that the work is parallelised."""
    n_tasks = min(n_output_rows // _COPIES_PER_TASK, get_max_tasks(rows.sparkSession))
    return rows.repartition(n_tasks) if n_tasks > 1 else rows


def _score_tile(lane: pa.Table, block: pa.Table, k: int, keys: list[str]) -> pa.Table:
    enable_arrow_memory_release()
    lane, excluded_ids = _split_users_and_exclusions(lane)
    if not len(lane):
        return _group_into_lists(
            lane.select(keys), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        )
    order = pc.sort_indices(block["doc_id"]).to_numpy()
    dims = len(block["vec"][0])
    docs = to_ordered_matrix(block["vec"], dims, order)
    users = to_padded_matrix(lane["vec"].combine_chunks(), dims)
    lengths = pc.list_value_length(lane["vec"]).to_numpy()
    lane = lane.drop_columns("vec")
    block = block.drop_columns("vec").take(order)
    block_doc_ids = block["doc_id"].to_numpy()
    floor = lane["floor"].to_numpy()
    floor_doc = lane["floor_doc"].fill_null(0).to_numpy()

    def to_indices(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return id_lists.value_parent_indices().to_numpy(), np.searchsorted(
            block_doc_ids, id_lists.flatten().to_numpy()
        )

    def score_length_group(length: int) -> ScoredPairs:
        """Score the users with one vector length, so that short vectors avoid the cost of padded topics."""
        user_idx = np.flatnonzero(lengths == length)
        topics = slice(max(1, length))
        truncated_docs = np.ascontiguousarray(docs[:, topics])
        rows, *rest = best_products(
            users[user_idx, topics],
            truncated_docs,
            k,
            floor[user_idx],
            to_indices(excluded_ids.take(user_idx)),
        )
        return user_idx[rows], *rest

    if "probes" in lane.column_names:
        probes = unpack_vectors(lane["probes"].combine_chunks(), np.uint8, (-1,))
        exclusions = to_indices(excluded_ids)
        rows, columns, scores = top_k_probed_products(
            users, docs, k, floor, exclusions, probes, block["cluster"].to_numpy()
        )
    else:
        rows, columns, scores = map(
            np.concatenate, zip(*map(score_length_group, np.unique(lengths)))
        )
    doc_ids = block_doc_ids[columns]
    above_floor = (scores != floor[rows]) | (doc_ids < floor_doc[rows])
    return _group_into_lists(
        lane.select(keys), rows[above_floor], doc_ids[above_floor], scores[above_floor]
    )


def _split_users_and_exclusions(lane: pa.Table) -> tuple[pa.Table, pa.Array]:
    """Split a lane into its user rows and the excluded doc ids for each of them."""
    if "banned" not in lane.column_names:
        return lane, pa.nulls(len(lane), pa.list_(pa.int64()))
    exclusions = lane.select(["user_id", "banned"]).filter(lane["banned"].is_valid())
    users = lane.filter(lane["banned"].is_null())
    indices = pc.index_in(
        users["user_id"], exclusions["user_id"].combine_chunks(), skip_nulls=True
    )
    return users, exclusions["banned"].take(indices).combine_chunks()


def _merge_top_k_lists(
    batches: Iterator[pa.RecordBatch], k: int, keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Merge all lists with equal `keys` into one top-`k` list. The batches must be sorted by `keys`."""
    pending = []
    chunk_size = _MERGE_BATCH_SIZE // k + 1
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        lists = pa.concat_batches([*pending, chunk])
        key_codes = (
            lists[key].dictionary_encode("encode").indices.to_numpy() for key in keys
        )
        group_starts = np.unique(np.concatenate([*map(run_starts, key_codes)]))
        group_ids = np.repeat(group_starts, np.diff(group_starts, append=len(lists)))
        rows = np.repeat(group_ids, lists["scores"].value_lengths().to_numpy())
        doc_ids, scores = (
            lists[name].flatten().to_numpy() for name in ("doc_ids", "scores")
        )
        top_idx = top_k_indices(rows, scores, doc_ids, k)
        [merged] = _group_into_lists(
            pa.table(lists).select(keys),
            rows[top_idx],
            doc_ids[top_idx],
            scores[top_idx],
        ).to_batches()
        # Carry over the last user, whose lists may continue in the next batch.
        pending = [merged[-1:].cast(lists.schema)]
        yield merged[:-1]
    yield from pending


def _group_into_lists(
    keys: pa.Table, rows: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """For each run of equal `rows`, return that row of `keys` with the run's `doc_ids` and `scores` as lists."""
    starts = run_starts(rows)
    offsets = np.append(starts, len(rows)).astype(np.int32)
    grouped = keys.take(rows[starts])
    for name, values in ("doc_ids", doc_ids), ("scores", scores):
        grouped = grouped.append_column(name, pa.ListArray.from_arrays(offsets, values))
    return grouped
