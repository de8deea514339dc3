"""Near-duplicate detection using a chosen-path similarity join on word shingles.

Identical sets are deduplicated, chosen-path trees over MinHash sketches generate candidate groups, and
every edge is verified against the full shingle sets. Tasks emit only edges that merge components, so a
group of n near-duplicates yields about n edges. A large, mostly disconnected group, such as pages
from one template, is split by its rare shingles before its members are compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    every,
    explode,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from thawline.llm.batches import split_batches_by_bytes, iter_values
from thawline.llm.chosen_path import (
    SKETCH_SIZE,
    ChosenPathForest,
    find_candidate_groups,
)
from thawline.llm.components import label_connected_components
from thawline.llm.documents import broadcast_if_small, text_or_empty
from thawline.llm.prefix_filter import group_by_rare_shingles
from thawline.llm.shingles import compute_minhash_tokens, overlaps, mix64, hash_shingles
from thawline.llm.tiles import assign_tiles, map_tiles
from thawline.operators.components import connected_components
from thawline.operators.joins import anti_join_ids, join_by_key, semi_join_ids
from thawline.operators.ordering import exact
from thawline.sources.scratch import frees_unread_tables, materialize

# Fixed overhead added to each set's shingle count, so that block weight also bounds the number of sets.
_WEIGHT_PER_SET = 500

# Tiling replicates a group's texts once per block outside its largest component. Above this count, prefix filtering is cheaper.
_CROWDED_BLOCKS = 4
_BYTES_AT_ONCE = 1 << 20


@frees_unread_tables
def near_duplicates(
    docs: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(threshold=0.8),
    *,
    width: int = 5,
    block_weight: int = 400_000,
) -> DataFrame:
    """Cluster documents whose sets of `width`-word shingles meet the forest's Jaccard similarity threshold.

    Returns one row per row of `docs`: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    connected component) and `kept`. Null texts and texts with no words never match. Rows with a null id
    never match either; they are kept with a null component. Rows with the same id share a component.
    Duplicate rows are compared once. Texts are never truncated, the threshold is inclusive, and empty
    input returns no rows. `block_weight` is the approximate maximum number of shingles that one side of
    a comparison holds in memory.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"),
        text_or_empty().cast("binary").alias("text"),
    )
    sketches = materialize(_compute_sketches(texts, forest, width))
    sets, duplicate_edges = _deduplicate_sets(
        sketches.filter(isnotnull("id") & (col("n_shingles") > 0))
    )

    members = materialize(find_candidate_groups(sets, forest))
    candidate_ids = broadcast_if_small(materialize(members.select("id").distinct()))
    candidates = materialize(texts.join(candidate_ids, "id", "semi").distinct())

    def verify_candidates(tiles: DataFrame) -> DataFrame:
        rows = tiles.select("tile", "left", "right", "id").join(candidates, "id")
        return map_tiles(
            rows,
            lambda tile: _verify_tile_candidates(tile, forest.threshold, width),
            "id long, component_id long",
        )

    # Compare within blocks first: this connects most of a large group and avoids most cross-block comparisons.
    block_counts = materialize(
        members.groupBy("group").agg(
            ceil(F.sum("weight") / block_weight).alias("n_blocks")
        )
    )
    blocks = join_by_key(members, block_counts, "group")
    tile_id = xxhash64("group", pmod(xxhash64("group", "id"), col("n_blocks")))
    within_block_tiles = blocks.select(
        tile_id.alias("tile"), explode(array("id", "group")).alias("id")
    ).distinct()
    within_block_tiles = within_block_tiles.withColumns(
        {"left": lit(True), "right": lit(True)}
    )
    components = connected_components(
        verify_candidates(within_block_tiles).union(duplicate_edges)
    )
    if not block_counts.filter(col("n_blocks") > 1).isEmpty():
        large_groups = _regroup_by_component(
            blocks.filter(col("n_blocks") > 1).drop("n_blocks"), components
        )
        cross_block_tiles = _build_cross_block_tiles(
            large_groups, candidates, components, forest.threshold, width, block_weight
        )
        components = _update_components(
            components, verify_candidates(cross_block_tiles)
        )

    component_id = coalesce("component_id", "id")
    return join_by_key(
        sketches.select("id", "n_shingles"), components, "id", "left"
    ).select(
        col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


@frees_unread_tables
def drop_near_duplicates(
    docs: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(threshold=0.8),
    *,
    width: int = 5,
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicates` keeps, preserving all columns."""
    duplicate_ids = materialize(
        near_duplicates(docs, forest, width=width).filter(~col("kept")).select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "anti",
    )


def _compute_sketches(
    texts: DataFrame, forest: ChosenPathForest, width: int
) -> DataFrame:
    """Compute each text's `n_shingles`, shingle set `digest`, full MinHash token per tree (`roots`) and `sketch`."""
    n_trees = forest.n_trees
    multipliers = (
        np.random.default_rng(forest.seed).integers(
            2**32, size=n_trees + SKETCH_SIZE, dtype=np.uint32
        )
        | 1
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.zeros((len(batch), len(multipliers)), np.uint64)
            sizes = []
            digests = []
            for row, text in enumerate(iter_values(batch["text"])):
                shingles = hash_shingles(text, width)
                sizes.append(len(shingles))
                digests.append(xxh3_128_digest(shingles.tobytes()))
                if len(shingles):
                    tokens[row] = compute_minhash_tokens(shingles, multipliers)
            offsets = np.arange(len(batch) + 1) * n_trees
            roots = pa.ListArray.from_arrays(
                offsets, tokens[:, :n_trees].ravel().view(np.int64)
            )
            sketches = map(
                bytes,
                mix64(tokens[:, n_trees:] + multipliers[n_trees:]).astype(np.uint8),
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": sizes,
                    "digest": digests,
                    "roots": roots,
                    "sketch": [*sketches],
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "id long, n_shingles long, digest binary, roots array<long>, sketch binary",
    )


def _deduplicate_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per distinct set, keyed by its smallest id, and the edges (`id`, `first`) from its other ids."""
    canonical_ids = (
        sketches.groupBy("digest")
        .agg(F.min("id").alias("first"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    duplicates = join_by_key(sketches.select("digest", "id"), canonical_ids, "digest")
    duplicates = materialize(duplicates.groupBy("digest", "id", "first").count())
    is_canonical = col("id") == col("first")
    sets = sketches.join(
        broadcast_if_small(duplicates.filter(~is_canonical).select("digest", "id")),
        ["digest", "id"],
        "anti",
    )
    sets = sets.select(
        "id", (col("n_shingles") + _WEIGHT_PER_SET).alias("weight"), "roots", "sketch"
    )
    # Duplicate rows share an id, which would cause fan-out in joins on id.
    if duplicates.filter(is_canonical & (col("count") > 1)).count():
        sets = materialize(sets.distinct())
    return sets, duplicates.filter(~is_canonical).select("id", "first")


def _verify_tile_candidates(
    tile: pa.RecordBatch, threshold: float, width: int
) -> pa.RecordBatch:
    """Compare the full sets on a tile's two sides and link each id to the smallest id in its local component."""
    tile, exact_threshold = tile.sort_by("id"), exact(threshold)
    sets = [hash_shingles(text, width) for text in tile["text"].to_pylist()]
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("left", "right")
    )
    intersection = overlaps(sets, left, right)
    sizes = np.array([*map(len, sets)])
    union = sizes[left, None] + sizes[right] - intersection
    left_matches, right_matches = np.nonzero(
        intersection * float(exact_threshold.denominator)
        >= union * float(exact_threshold.numerator)
    )
    ids = tile["id"].to_numpy()
    component_ids = ids[
        label_connected_components(len(ids), left[left_matches], right[right_matches])
    ]
    return pa.record_batch(
        {
            "id": ids[component_ids < ids],
            "component_id": component_ids[component_ids < ids],
        }
    )


def _build_cross_block_tiles(
    members: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    threshold: float,
    width: int,
    block_weight: int,
) -> DataFrame:
    """Build tiles covering all pairs in each group, except those that are already connected or cannot match."""
    non_core_weights = (
        members.filter(col("label") != col("group"))
        .groupBy("group")
        .agg(F.sum("weight").alias("weight"))
    )
    oversized_groups = materialize(
        non_core_weights.filter(col("weight") > _CROWDED_BLOCKS * block_weight)
    )
    if oversized_groups.isEmpty():
        return assign_tiles(members, block_weight)

    shingles = materialize(
        _explode_shingles(
            semi_join_ids(
                texts, semi_join_ids(members, oversized_groups, "group"), "id"
            ),
            width,
        )
    )
    subgroups = group_by_rare_shingles(shingles, threshold).withColumn(
        "weight", col("size") + _WEIGHT_PER_SET
    )
    subgroups = _regroup_by_component(subgroups, components).groupBy(
        "group", "id", "label"
    )
    subgroups = materialize(
        subgroups.agg(
            F.max("weight").alias("weight"), every("passive").alias("passive")
        )
    )
    # Passive members need not be compared with each other, so tile them as a single component.
    is_passive = col("passive") & (col("label") != col("group"))
    subgroups = subgroups.withColumn(
        "label", struct(is_passive, when(is_passive, 0).otherwise(col("label")))
    ).drop("passive")
    regular_tiles = assign_tiles(
        anti_join_ids(members, oversized_groups, "group"), block_weight
    )
    return regular_tiles.drop("label").unionByName(
        assign_tiles(subgroups, block_weight).drop("label")
    )


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per `shingle` of each text, with its set `size`. `variant` distinguishes texts that share an id."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BYTES_AT_ONCE):
            sets = [
                hash_shingles(text, width).view(np.int64)
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(sets, pa.list_(pa.int64()))
            )

    rows = texts.select("id", xxhash64("text").alias("variant"), "text")
    sets = rows.mapInArrow(
        shingle_batches, "id long, variant long, shingles array<long>"
    )
    return sets.select(
        "id",
        "variant",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )


def _regroup_by_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Label members by component and merge groups that share the same largest component (`core`)."""
    labelled = materialize(_with_component_label(members, components, "id", "label"))
    component_weights = labelled.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("group").agg(
        F.max(struct("weight", "label"))["label"].alias("core")
    )
    merged = (
        join_by_key(labelled, largest_components, "group")
        .drop("group")
        .withColumnRenamed("core", "group")
    )
    return materialize(merged.distinct())


def _update_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update the components with new edges, most of which fall within an existing component."""
    labelled_edges = _with_component_label(
        _with_component_label(edges.toDF("a", "b"), components, "a", "id"),
        components,
        "b",
        "component_id",
    )
    cross_component_edges = materialize(
        labelled_edges.select(components.columns).filter(
            col("id") != col("component_id")
        )
    )
    return (
        components
        if cross_component_edges.isEmpty()
        else connected_components(components.union(cross_component_edges))
    )


def _with_component_label(
    rows: DataFrame, components: DataFrame, key: str, label_col: str
) -> DataFrame:
    return join_by_key(rows, components.toDF(key, label_col), key, "left").withColumn(
        label_col, coalesce(label_col, key)
    )
