"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet every source's token target, the solution minimises relative
entropy to the original corpus. Rates have the form `min(max_copies, exp(tilt[source] + slopes . x))`,
where `x` are covariates whose per-token mean should be preserved. Tilts and slopes minimise the
convex dual. Its Hessian is diagonal in the tilts, so a Newton step updates them as a DataFrame and
only the small Schur complement for the slopes is collected to the driver.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log2,
    md5,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from thawline.functions.hashing import random_bits
from thawline.llm.documents import (
    DOCUMENT_KEY,
    broadcast_if_small,
    repeat_rows,
    text_key,
    word_count,
)
from thawline.operators.joins import join_by_key
from thawline.operators.ordering import global_rank
from thawline.sources.scratch import frees_unread_tables, materialize

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 50
_MIN_STEP_SIZE = 1e-3
_ROWS_PER_TASK = 100_000
_MIN_BINS = 1024

# Capped documents add no curvature. A small value keeps the step finite when an entire source is capped.
_CURVATURE_AT_CAP = 0.01


class _DualIterate(NamedTuple):
    """Dual solver state: per-source tilts and aggregates, plus the global values needed for a Newton step."""

    sources: DataFrame
    slopes: np.ndarray
    value: float
    residual: float
    slope_step: np.ndarray


def length_bucket(size: Column) -> Column:
    """Return the log2 bucket of a document's size, used as the default covariate."""
    return floor(log2(size + 1))


@frees_unread_tables
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    covariates: Sequence[Column] | None = None,
    slack: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document (`doc_id`, `text`, `source`) to sample.

    `weights` has `source` and `weight` columns. Missing sources get weight 0, and null is treated as a
    regular source. The total target is `budget` times the corpus word count. Each document is sampled at
    most `max_copies` times, which caps each source's target; the excess is redistributed by weight.

    `covariates` are low-cardinality numeric expressions over `docs`, with null treated as 0. The default
    is `length_bucket`. Source targets are hard constraints, while covariate constraints are relaxed by
    `slack` times their slope so that they cannot make the problem infeasible.

    Returns one row per row of `docs`: `doc_id`, `text_key`, `source`, `size`, `source_size`,
    `target`, `rate`, `copies` and `taken` (size times copies). Each source's sampled word count is within
    half a document of its target. Null texts have size 0, and duplicate rows are counted separately. Texts
    are never truncated. Ties in the random draw go to the lower id, and empty input returns no rows.
    Raises an error if the solver does not converge, rather than returning a mix that violates its constraints.
    """
    if budget < 0 or slack <= 0 or max_copies < 1 or max_copies != int(max_copies):
        raise ValueError(
            "need budget >= 0, slack > 0 and a whole number of copies, at least 1"
        )
    covariate_array = array(
        *(coalesce(x.cast("double"), lit(0.0)) for x in covariates or [lit(0)])
    )
    # Wrap the source in a struct to make the join key null-safe.
    key = struct("source").alias("key")
    doc_sizes = docs.select(
        "doc_id",
        text_key(),
        key,
        word_count().alias("size"),
        covariate_array.alias("x"),
    )
    if covariates is None:
        doc_sizes = doc_sizes.withColumn(
            "x", array(length_bucket(col("size")).cast("double"))
        )
    doc_sizes = materialize(doc_sizes)
    n_covariates = len(covariates or [0])

    cells = _coalesce_partitions(
        materialize(doc_sizes.groupBy("key", "x").agg(F.sum("size").alias("tokens")))
    )
    targets = _compute_source_targets(cells, weights, budget, max_copies)
    tilts, rate = _solve_dual(cells, targets, n_covariates, max_copies, slack)
    doc_rates = materialize(
        join_by_key(doc_sizes, broadcast_if_small(tilts), "key")
        .withColumn("rate", rate)
        .drop("x", "tilt")
    )
    columns = "key.source", "size", "source_size", "target", "rate", "copies"
    sampled_words = (col("copies") * col("size")).alias("taken")
    return _round_to_copies(doc_rates, seed).select(
        *DOCUMENT_KEY, *columns, sampled_words
    )


@frees_unread_tables
def mix(docs: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """Resample `docs` according to `plan_mix` with the given settings, preserving all columns.

    Rows with the same id, text and source are indistinguishable. If the plan assigns them different copy
    counts, one representative row is repeated for their combined count, so the targets are still met.
    """
    grouped_plan = plan_mix(docs, weights, **settings).groupBy(
        "doc_id", xxhash64("text_key", "source").alias("row_key")
    )
    is_uniform = F.min("copies") == F.max("copies")
    copy_counts = grouped_plan.agg(
        is_uniform.alias("alike"),
        when(is_uniform, F.max("copies")).otherwise(F.sum("copies")).alias("copies"),
    )
    copy_counts = materialize(
        copy_counts.filter(col("copies") > 0).toDF(
            "taken_id", "taken_key", "alike", "copies"
        )
    )
    rows = docs.select(
        "doc_id",
        xxhash64(text_key(), "source").alias("row_key"),
        struct("*").alias("row"),
    )
    join_condition = col("doc_id").eqNullSafe(col("taken_id")) & (
        col("row_key") == col("taken_key")
    )

    uniform_rows = rows.join(
        broadcast_if_small(copy_counts.filter("alike")), join_condition
    )
    nonuniform_counts = copy_counts.filter(~col("alike"))
    mixed = uniform_rows.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
    if not nonuniform_counts.count():
        return mixed
    duplicate_groups = rows.join(
        broadcast_if_small(nonuniform_counts), join_condition
    ).groupBy("doc_id", "row_key", "copies")
    representatives = duplicate_groups.agg(
        min_by("row", md5(to_json("row"))).alias("row")
    )
    return mixed.union(repeat_rows(representatives, "copies").select("row.*"))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign `weight_cycle` round-robin to the sources, ordered by code point with nulls last."""
    ranked = global_rank(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = lit([float(value) for value in weight_cycle])[
        (col("place") % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a frequently read DataFrame to a partition count based on its row count."""
    return df.coalesce(df.count() // _ROWS_PER_TASK + 1)


def _compute_source_targets(
    cells: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's `source_size` and `target`, allocating the budget by weighted water-filling."""
    source_weights = (
        _coalesce_partitions(weights)
        .groupBy(struct("source").alias("key"))
        .agg(F.max("weight").alias("weight"))
    )
    sizes = (
        cells.groupBy("key")
        .agg(F.sum("tokens").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    sources = materialize(
        sizes.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    capacity = col("source_size") * float(max_copies)
    level = 0.0
    prev_n_capped = None
    while True:
        is_capped = col("weight") * level > capacity
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        n_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            remaining_budget,
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "key",
                "source_size",
                least(col("weight") * level, capacity).alias("target"),
            )
        level = max(level, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def _solve_dual(
    cells: DataFrame, targets: DataFrame, n: int, max_copies: int, slack: float
) -> tuple[DataFrame, Column]:
    """Solve the dual by damped Newton steps. Returns the tilts, and the rate as an expression over `tilt` and `x`."""
    weighted_sums = (F.sum(col("tokens") * col("x")[k]) for k in range(n))
    total_tokens, *moments = (
        value or 0 for value in cells.agg(F.sum("tokens"), *weighted_sums).first()
    )
    centred = [col("x")[k] - moments[k] / max(total_tokens, 1) for k in range(n)]
    ridge = slack * max(total_tokens, 1)

    def evaluate(tilts: DataFrame, slopes: np.ndarray) -> _DualIterate:
        return _evaluate_dual(
            join_by_key(cells, tilts, "key"), centred, slopes, max_copies, ridge
        )

    columns = "key", "source_size", "target"
    initial_tilt = coalesce(log(try_divide("target", "source_size")), lit(0.0))
    current = evaluate(targets.withColumn("tilt", initial_tilt), np.zeros(n))
    for _ in range(_MAX_NEWTON_STEPS):
        if current.residual <= _TOLERANCE:
            break
        coupling_term = sum(
            col("coupling")[k] * float(current.slope_step[k]) for k in range(n)
        )
        tilt_step = -(col("excess") + coupling_term) * col("inverse_curvature")
        step_size = 1.0
        while True:
            trial_tilts = current.sources.select(
                *columns, (col("tilt") + step_size * tilt_step).alias("tilt")
            )
            trial = evaluate(
                trial_tilts, current.slopes + step_size * current.slope_step
            )
            if (
                trial.value <= current.value + 1e-12 * total_tokens
                or step_size < _MIN_STEP_SIZE
            ):
                break
            step_size /= 4
        current = trial
    if current.residual > _TOLERANCE:
        raise ArithmeticError(
            f"after {_MAX_NEWTON_STEPS} steps the mix misses a constraint by {current.residual:.1e}"
        )
    return current.sources.select(*columns, "tilt"), _sampling_rate(
        _exponent(centred, current.slopes), max_copies
    )


def _exponent(centred: list[Column], slopes: np.ndarray) -> Column:
    return col("tilt") + sum(x * float(slope) for x, slope in zip(centred, slopes))


def _is_free(max_copies: int) -> Column:
    """Check whether a source's rate is a free variable. Excluded or fully capped sources have infinite tilt, so a fixed rate."""
    return (col("target") > 0) & (col("target") < col("source_size") * max_copies)


def _sampling_rate(exponent: Column, max_copies: int) -> Column:
    fixed_rate = when(col("target") > 0, float(max_copies)).otherwise(0.0)
    return when(
        _is_free(max_copies), least(exp(exponent), lit(float(max_copies)))
    ).otherwise(fixed_rate)


def _evaluate_dual(
    cells: DataFrame, x: list[Column], slopes: np.ndarray, max_copies: int, ridge: float
) -> _DualIterate:
    """Evaluate the dual objective, gradient and Hessian at the cells' `tilt` and the given slopes."""
    dims = range(len(x))
    exponent = _exponent(x, slopes)
    is_free = _is_free(max_copies)
    sampled_tokens = col("tokens") * _sampling_rate(exponent, max_copies)
    over_cap = exponent - math.log(max_copies)
    curvature = sampled_tokens * when(~is_free, 0.0).when(
        over_cap > 0, _CURVATURE_AT_CAP
    ).otherwise(1.0)
    integral = sampled_tokens * when(
        is_free, 1 + greatest(over_cap, lit(0.0))
    ).otherwise(exponent)
    sources = materialize(
        cells.groupBy("key", "source_size", "target", "tilt").agg(
            (F.sum(integral) - col("tilt") * col("target")).alias("value"),
            (F.sum(sampled_tokens) - col("target")).alias("excess"),
            coalesce(try_divide(lit(1.0), F.sum(curvature)), lit(0.0)).alias(
                "inverse_curvature"
            ),
            array(*(F.sum(sampled_tokens * x[k]) for k in dims)).alias("imbalance"),
            array(*(F.sum(curvature * x[k]) for k in dims)).alias("coupling"),
            array(
                *(array(*(F.sum(curvature * x[j] * x[k]) for k in dims)) for j in dims)
            ).alias("spread"),
        )
    )
    scaled_coupling = [col("coupling")[k] * col("inverse_curvature") for k in dims]
    objective, max_relative_error, total_target, imbalance, rhs_correction, schur = (
        sources.agg(
            F.sum("value"),
            F.max(try_divide(F.abs("excess"), "target")),
            F.sum("target"),
            array(*(F.sum(col("imbalance")[k]) for k in dims)),
            array(*(F.sum(scaled_coupling[k] * col("excess")) for k in dims)),
            array(
                *(
                    F.sum(col("spread")[j][k] - scaled_coupling[j] * col("coupling")[k])
                    for j in dims
                    for k in dims
                )
            ),
        ).first()
    )
    if not total_target:
        return _DualIterate(sources, slopes, 0.0, 0.0, slopes)
    gradient = np.array(imbalance) + ridge * slopes
    step = np.linalg.solve(
        np.reshape(schur, (len(x), len(x))) + ridge * np.eye(len(x)),
        np.array(rhs_correction) - gradient,
    )
    residual = max(max_relative_error, np.abs(gradient).max() / total_target)
    return _DualIterate(
        sources, slopes, objective + ridge * slopes @ slopes / 2, residual, step
    )


def _round_to_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Add `copies`: the floor of the rate, plus one for documents selected by Pareto sampling.

    Documents are selected until their words cover the source's total from fractional rates. They are
    selected in whole bins, and only the boundary bin is sorted, so a skewed source is never sorted in one task.
    """
    n_bins = max(_MIN_BINS, math.isqrt(doc_rates.count()))
    fraction = col("rate") - floor("rate")
    draw = (pmod(random_bits(seed, "mix", *DOCUMENT_KEY), 2**52) + 0.5) / 2**52
    priority = draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw))
    binned_docs = doc_rates.withColumn(
        "bin", when(fraction > 0, floor(priority * n_bins))
    )
    bins = binned_docs.filter(isnotnull("bin")).groupBy("key", "bin")
    bins = bins.agg(
        F.sum("size").alias("words"), F.sum(fraction * col("size")).alias("due")
    )
    binned_docs = join_by_key(
        binned_docs,
        broadcast_if_small(materialize(_select_bins_greedily(bins))),
        "key",
        "left",
    )

    in_boundary_bin = coalesce(col("bin") == col("split.bin"), lit(False))
    is_selected = (
        col("bin") < coalesce("first_skipped", lit(n_bins + 1))
    ) | array_contains("late", col("bin"))
    flagged_docs = binned_docs.filter(~in_boundary_bin).select(
        *doc_rates.columns, is_selected.alias("wins")
    )
    flagged_docs = flagged_docs.union(
        _select_boundary_bin_rows(
            binned_docs.filter(in_boundary_bin).select(*doc_rates.columns, "due"), draw
        ).drop("due")
    )
    return flagged_docs.withColumn(
        "copies", floor("rate") + zeroifnull(col("wins").cast("long"))
    )


def _select_boundary_bin_rows(rows: DataFrame, draw: Column) -> DataFrame:
    """Add `wins`, flagging rows in `draw` order that bring their source closer to its remaining word quota (`due`).

    Duplicate rows fall in the same bin, so they are collapsed into one row with a count before sorting.
    """
    sort_keys = draw, *DOCUMENT_KEY, "rate"
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_words = zeroifnull(
        F.sum(col("count") * col("size")).over(preceding_window)
    )
    expanded_rows = repeat_rows(
        rows.groupBy(rows.columns).count().withColumn("before", preceding_words),
        "count",
    )
    reduces_error = col("before") + (col("repeat") - 0.5) * col("size") < col("due")
    return expanded_rows.select(*rows.columns, reduces_error.alias("wins"))


def _select_bins_greedily(bins: DataFrame) -> DataFrame:
    """Select each source's bins in order, skipping any that exceed the remaining word quota.

    Returns the `first_skipped` bin, the bins selected after it (`late`), the remaining quota (`due`),
    and the smallest skipped bin (`split`), which is the boundary bin used to fill that quota.
    """

    def accumulate_bin(acc: Column, entry: Column) -> Column:
        fits = entry.words <= acc.due
        selected_after_skip = when(
            fits & isnotnull(acc.first_skipped), array_append(acc.late, entry.bin)
        )
        skipped = when(
            ~fits, struct(entry.words.alias("words"), entry.bin.alias("bin"))
        )
        return struct(
            when(fits, acc.due - entry.words).otherwise(acc.due).alias("due"),
            coalesce(acc.first_skipped, when(~fits, entry.bin)).alias("first_skipped"),
            selected_after_skip.otherwise(acc.late).alias("late"),
            least(acc.split, skipped).alias("split"),
        )

    sources = bins.groupBy("key").agg(
        F.round(F.sum("due"), 3).alias("due"),
        sort_array(collect_list(struct("bin", "words"))).alias("bins"),
    )
    state_schema = "struct<due double, first_skipped long, late array<long>, split struct<words long, bin long>>"
    initial_state = struct("due", lit(None), array(), lit(None)).cast(state_schema)
    return sources.select(
        "key", aggregate("bins", initial_state, accumulate_bin).alias("filled")
    ).select("key", "filled.*")
