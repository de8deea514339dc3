"""Deterministic splits of the edit matrix: train/test by user, per-user holdout, and validation."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    sequence,
    transform,
    when,
)

from thawline import defaults
from thawline.functions.hashing import digest, random_below, random_bits
from thawline.operators.joins import join_by_key, semi_join_ids
from thawline.operators.ordering import (
    is_among_lowest_digests,
    dense_index,
    exact,
    global_rank,
    top_per_group,
)
from thawline.sources.scratch import materialize

TRAIN, TEST = "train", "test"
USER_DOC_KEYS = ["user_id", "doc_id"]


def validate_test_fraction(fraction: float) -> None:
    """Raise `ValueError` unless `fraction` is in [0, 1), so that some users remain for training."""
    if not 0 <= fraction < 1:
        raise ValueError(
            f"the test fraction must be at least 0 and below 1, not {fraction}"
        )


def split_users(
    cells: DataFrame,
    fraction: float = defaults.TEST_FRACTION,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Add `split`: 'test' for the rows of exactly floor(fraction * n) random users, otherwise 'train'."""
    validate_test_fraction(fraction)
    is_test = is_among_lowest_digests(
        cells.select("user_id"),
        digest(seed, "split", "user_id"),
        lambda n: math.floor(exact(fraction) * n),
    )
    return cells.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def select_split(split_cells: DataFrame, split: str) -> DataFrame:
    """Return the train or test rows from the output of `split_users`."""
    return split_cells.filter(col("split") == split).drop("split")


def sample_holdout_positives(
    test: DataFrame,
    size: int = defaults.HOLDOUT_SIZE,
    *,
    max_share: float = 0.5,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Sample `size` random docs per eligible user as (`user_id`, 1-based `slot`, `doc_id`).

    A user is eligible if the holdout is at most `max_share` of their docs. This is checked on the top N of
    their randomly ordered docs, so no user's full history is sorted or counted in a single task.
    """
    if size < 1 or not 0 < max_share <= 1:
        raise ValueError(
            "a holdout needs a size of at least 1 and a share above 0, up to 1"
        )
    min_docs = math.ceil(size / exact(max_share))
    hashed = test.select(
        *USER_DOC_KEYS, digest(seed, "holdout", *USER_DOC_KEYS).alias("draw")
    )
    candidates = top_per_group(hashed, ["user_id"], ["draw"], min_docs, "slot")
    with_counts = candidates.withColumn(
        "n", count("*").over(Window.partitionBy("user_id"))
    )
    return with_counts.filter((col("n") == min_docs) & (col("slot") <= size)).select(
        "user_id", "slot", "doc_id"
    )


def drop_holdout(cells: DataFrame, holdout: DataFrame) -> DataFrame:
    """Remove held-out cells, leaving only those a recommender may use as input."""
    return cells.join(holdout, USER_DOC_KEYS, "anti")


def mark_holdout(cells: DataFrame, holdout: DataFrame) -> DataFrame:
    """Add a boolean `held_out` flag to every cell."""
    holdout_flags = holdout.select(*USER_DOC_KEYS, lit(True).alias("held_out"))
    return cells.join(holdout_flags, USER_DOC_KEYS, "left").withColumn(
        "held_out", isnotnull("held_out")
    )


def build_evaluation_cells(test: DataFrame, holdout: DataFrame) -> DataFrame:
    """Materialize the evaluation set: all cells of users who have a holdout, flagged with `held_out`."""
    return materialize(mark_holdout(semi_join_ids(test, holdout, "user_id"), holdout))


def get_seen_cells(eval_cells: DataFrame) -> DataFrame:
    """Return the cells from `build_evaluation_cells` that are not held out, for use as recommender input."""
    return eval_cells.filter(~col("held_out")).drop("held_out")


def sample_unedited(
    cells: DataFrame,
    doc_index: DataFrame,
    size: int = defaults.HOLDOUT_SIZE,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Uniformly sample `size` distinct unedited docs per user as (`user_id`, 1-based `slot`, `doc_id`).

    `doc_index` (`doc_id`, `doc_idx`) indexes the candidate docs. Positions are sampled among each user's
    unedited docs, then offset by the number of preceding edited docs to get doc indices. There is no
    rejection sampling, so a user with fewer than `size` unedited docs gets all of them.
    """
    n_docs = doc_index.count()
    edited = join_by_key(cells, doc_index, "doc_id", "left").select(
        "user_id", "doc_idx"
    )
    edited = global_rank(edited, ["user_id", asc_nulls_last("doc_idx")], "place")
    users = edited.groupBy("user_id").agg(
        F.min("place").alias("first_place"),
        (n_docs - count("doc_idx")).alias("n_unedited"),
    )
    users = users.withColumn(
        "picks", _sample_without_replacement(col("n_unedited"), size, seed)
    )
    n_unedited_before = col("doc_idx") - (col("place") - col("first_place"))
    offsets = (
        join_by_key(edited, users, "user_id")
        .groupBy("user_id")
        .agg(
            array(
                *(count_if(n_unedited_before <= get("picks", i)) for i in range(size))
            ).alias("skips")
        )
    )
    doc_indices = transform("picks", lambda position, i: position + col("skips")[i])
    sampled = users.join(offsets, "user_id").select(
        "user_id", explode(doc_indices).alias("doc_idx")
    )
    random_order = [random_bits(seed, "slot", "user_id", "doc_idx"), "doc_idx"]
    ranked = top_per_group(sampled, ["user_id"], random_order, size, "slot")
    return join_by_key(ranked, doc_index, "doc_idx").select("user_id", "slot", "doc_id")


def _sample_without_replacement(bound: Column, size: int, seed: int) -> Column:
    """Uniformly sample up to `size` distinct integers in [0, `bound`) per user, using Floyd's algorithm."""

    def append_sample(acc: Column, max_value: Column) -> Column:
        candidate = random_below(max_value + 1, seed, "negative", "user_id", max_value)
        return array_append(
            acc, when(array_contains(acc, candidate), max_value).otherwise(candidate)
        )

    max_values = F.filter(sequence(bound - size, bound - 1), lambda value: value >= 0)
    return aggregate(max_values, array().cast("array<long>"), append_sample)


def holdout_with_negatives(
    test: DataFrame,
    doc_index: DataFrame,
    size: int = defaults.HOLDOUT_SIZE,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Combine `sample_holdout_positives` (`label` 1) with an equal number of unedited docs per user (`label` 0)."""
    positives = materialize(sample_holdout_positives(test, size, seed=seed))
    negatives = sample_unedited(
        semi_join_ids(test, positives, "user_id"), doc_index, size, seed
    )
    labelled = positives.withColumn("label", lit(1)).unionByName(
        negatives.withColumn("label", lit(0))
    )
    return labelled.select("user_id", "label", "slot", "doc_id")


def validation_split(
    cells: DataFrame, user_share: float = 0.05, stride: int = 5
) -> DataFrame:
    """Add `masked`: true for every `stride`-th cell of the `user_share` of users with the highest ids.

    Cells are numbered globally by user and doc, so the stride does not reset between users.
    """
    if not 0 <= user_share <= 1:
        raise ValueError(f"the user share must lie between 0 and 1, not {user_share}")
    if stride < 1:
        raise ValueError(f"the stride must be at least 1, not {stride}")
    cells = materialize(cells)
    users = dense_index(cells, "user_id", "user_idx")
    boundary_rows = users.filter(
        col("user_idx") == math.floor((1 - exact(user_share)) * users.count())
    ).collect()
    is_validation_user = (
        col("user_id") >= boundary_rows[0].user_id if boundary_rows else lit(False)
    )
    numbered = global_rank(cells.filter(is_validation_user), USER_DOC_KEYS, "place")
    validation_cells = numbered.withColumn("masked", col("place") % stride == 0).drop(
        "place"
    )
    return (
        cells.filter(~is_validation_user)
        .withColumn("masked", lit(False))
        .unionByName(validation_cells)
    )
