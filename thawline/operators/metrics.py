"""Ranking metrics on held-out edits, with bootstrap confidence intervals."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    percentile,
    pmod,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from thawline import defaults
from thawline.functions.vectors import array_literal
from thawline.operators.sampling import USER_DOC_KEYS
from thawline.sources.scratch import materialize
from thawline.sources.tables import create_local_dataframe

_VALUES_PER_BLOCK = 100_000


def label_recommendations(ranking: DataFrame, eval_cells: DataFrame) -> DataFrame:
    """Drop each user's seen docs without renumbering positions, and flag held-out docs as `hit`."""
    joined = ranking.join(
        eval_cells.select(*USER_DOC_KEYS, "held_out"), USER_DOC_KEYS, "left"
    )
    unseen = joined.filter(coalesce("held_out", lit(True)))
    return unseen.select(*ranking.columns, isnotnull("held_out").alias("hit"))


def hits_at_k(
    labelled: DataFrame,
    cutoffs: Sequence[int] = defaults.CUTOFFS,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Return hit counts as (`keys`, `k`, `hits`), omitting cut-offs before a group's first unseen doc."""
    if not cutoffs or min(cutoffs) < 1:
        raise ValueError(f"cut-offs must be at least 1: {cutoffs}")
    hit_counts = [
        struct(
            lit(k).alias("k"), count_if(col("hit") & (col("pos") <= k)).alias("hits")
        )
        for k in cutoffs
    ]
    per_group = labelled.groupBy(*keys).agg(
        F.min("pos").alias("first"), array(*hit_counts).alias("counts")
    )
    return (
        per_group.select(*keys, "first", inline("counts"))
        .filter(col("first") <= col("k"))
        .drop("first")
    )


def precision_recall_at_k(
    labelled: DataFrame,
    cutoffs: Sequence[int] = defaults.CUTOFFS,
    holdout_size: int = defaults.HOLDOUT_SIZE,
) -> DataFrame:
    """Return the output of `hits_at_k` with `prec` and `recall` columns added."""
    hits = col("hits")
    return hits_at_k(labelled, cutoffs).withColumns(
        {"prec": hits / col("k"), "recall": hits / holdout_size}
    )


def recall_of_edits(
    ranking: DataFrame, cells: DataFrame, cutoffs: Sequence[int] = defaults.CUTOFFS
) -> DataFrame:
    """Compute `n_docs`, `hits`, `prec` and `recall` per cut-off against each user's edited docs in `cells`."""
    hit_counts = [
        struct(lit(k).alias("k"), count_if(col("pos") <= k).alias("hits"))
        for k in cutoffs
    ]
    # Force a sort-merge join: Spark estimates an exploded ranking's size from the users alone and would broadcast it.
    joined = cells.join(
        ranking.select(*USER_DOC_KEYS, "pos").hint("merge"), USER_DOC_KEYS, "left"
    )
    per_user = joined.groupBy("user_id").agg(
        count("*").alias("n_docs"), array(*hit_counts).alias("counts")
    )
    per_cutoff = per_user.select("*", inline("counts")).select(
        "user_id", "k", "n_docs", "hits"
    )
    return per_cutoff.withColumns(
        {"prec": col("hits") / col("k"), "recall": col("hits") / col("n_docs")}
    )


def metric_summary(per_user: DataFrame, by: Sequence[str] = ("k",)) -> DataFrame:
    """Compute each group's user count and the mean and sample standard deviation of precision and recall."""
    return per_user.groupBy(*by).agg(
        count("*").alias("n_users"),
        avg("prec").alias("prec_mean"),
        stddev_samp("prec").alias("prec_sd"),
        avg("recall").alias("recall_mean"),
        stddev_samp("recall").alias("recall_sd"),
    )


def compare_hits(
    first: DataFrame, second: DataFrame, cutoffs: Sequence[int] = defaults.CUTOFFS
) -> DataFrame:
    """Compare two labelled, gap-free rankings by user, returning total hits and wins, draws and losses for `first`."""
    first_hits = zeroifnull("ours")
    second_hits = zeroifnull("theirs")
    paired = (
        hits_at_k(first, cutoffs)
        .withColumnRenamed("hits", "ours")
        .join(
            hits_at_k(second, cutoffs).withColumnRenamed("hits", "theirs"),
            ["user_id", "k"],
            "full",
        )
    )
    totals = paired.groupBy("k").agg(
        F.sum(first_hits).alias("first_hits"),
        F.sum(second_hits).alias("second_hits"),
        count_if(first_hits > second_hits).alias("wins"),
        count_if(first_hits == second_hits).alias("draws"),
        count_if(first_hits < second_hits).alias("losses"),
    )
    return (
        create_local_dataframe(first.sparkSession, [(k,) for k in cutoffs], "k int")
        .join(totals, "k", "left")
        .fillna(0)
    )


def random_baseline(
    seen: DataFrame,
    n_docs: int,
    cutoffs: Sequence[int] = defaults.CUTOFFS,
    holdout_size: int = defaults.HOLDOUT_SIZE,
) -> DataFrame:
    """Compute the mean and standard deviation of hits for random recommendations, per user and cut-off.

    Hits are modelled as binomial, with the sums truncated at the holdout size and not renormalised.
    """
    p_hit = holdout_size / col("n_candidates")

    def compute_moment(k: int, power: int) -> Column:
        weights = array_literal(
            [
                float(hits**power * math.comb(k, hits))
                for hits in range(min(k, holdout_size) + 1)
            ]
        )
        terms = transform(
            weights,
            lambda weight, hits: weight * p_hit**hits * (1 - p_hit) ** (k - hits),
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    moments = [
        struct(
            lit(k).alias("k"),
            compute_moment(k, 1).alias("mean"),
            compute_moment(k, 2).alias("square"),
        )
        for k in cutoffs
    ]
    candidate_counts = seen.groupBy("user_id").agg(
        (n_docs - count("*")).alias("n_candidates")
    )
    return candidate_counts.select("*", inline(array(*moments))).select(
        "user_id",
        "k",
        "n_candidates",
        col("mean").alias("expected_hits"),
        sqrt(greatest(col("square") - col("mean") ** 2, lit(0.0))).alias("sd_hits"),
    )


def bootstrap_interval(
    df: DataFrame,
    value_col: str,
    n_resamples: int = defaults.RESAMPLES,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return one row with `n`, `total`, `mean`, `sd` and a 95% bootstrap confidence interval for the mean.

    Instead of resampling individual rows, multinomial counts allocate the n draws to blocks of distinct
    values and then to the values within each block. This yields the same distribution.
    """
    if n_resamples < 1:
        raise ValueError(f"at least one resample is needed, not {n_resamples}")
    values = materialize(
        df.select(col(value_col).cast("double").alias("value")).dropna()
    )
    agg_funcs = {"n": count, "total": F.sum, "mean": avg, "sd": stddev_samp}
    stats_df = values.agg(
        *(agg_func("value").alias(name) for name, agg_func in agg_funcs.items())
    )
    stats = stats_df.first()
    n_blocks = max(1, math.ceil(stats.n / _VALUES_PER_BLOCK))
    value_counts = (
        values.groupBy("value")
        .count()
        .withColumn("block", pmod(xxhash64("value"), lit(n_blocks)))
    )
    block_sizes = np.zeros(n_blocks)
    for block_id, size in value_counts.groupBy("block").sum("count").collect():
        block_sizes[block_id] = size

    def resample_block(block: pa.Table) -> pa.Table:
        block, block_id = block.sort_by("value"), block["block"][0].as_py()
        draw_counts = np.random.default_rng(seed).multinomial(
            stats.n, block_sizes / stats.n, n_resamples
        )[:, block_id]
        rng = np.random.default_rng([seed, 1 + block_id])
        probabilities = block["count"].to_numpy() / block_sizes[block_id]
        distinct_values = block["value"].to_numpy()
        sums = [
            rng.multinomial(n_draws, probabilities) @ distinct_values
            for n_draws in draw_counts
        ]
        return pa.table({"resample": np.arange(n_resamples), "sum": sums})

    sums = value_counts.groupBy("block").applyInArrow(
        resample_block, "resample long, sum double"
    )
    means = sums.groupBy("resample").agg((F.sum("sum") / stats.n).alias("mean"))
    return means.agg(
        *(
            lit(stats[field.name]).cast(field.dataType).alias(field.name)
            for field in stats_df.schema
        ),
        avg("mean").alias("boot_mean"),
        stddev_pop("mean").alias("boot_sd"),
        percentile("mean", 0.025).alias("ci_low"),
        percentile("mean", 0.975).alias("ci_high"),
    )
