"""Distributed ranking, top-k selection and exact quantiles that avoid single-partition shuffles."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    substring,
    when,
)

from thawline.functions.vectors import array_literal
from thawline.sources.scratch import materialize

# Each search pass narrows the range to one of `_BINS` bins; only per-bin aggregates are collected to the driver.
_HEX_DIGITS = 3
_BINS = 16**_HEX_DIGITS

_DIGEST_DIGITS = 32


def exact(fraction: float | Fraction) -> Fraction:
    """Convert to a `Fraction` via the string form to avoid floating-point error, so 0.1 of 30 is exactly 3."""
    return Fraction(str(fraction))


def global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add `rank_col`, a 0-based global row number following the total order `order_by`.

    Range partitions are numbered in parallel and materialized to keep their boundaries stable. Each
    partition is then offset by the number of rows in the preceding partitions.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    n_preceding = 0
    for partition_id, first_row_id, count in partition_stats:
        offsets[partition_id] = n_preceding - first_row_id
        n_preceding += count
    rank = col("_place") + array_literal(offsets, "long")[col("_range")]
    return numbered.select(*df.columns, rank.alias(rank_col))


def dense_index(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """Build a (`key`, `index_col`) lookup table that numbers the distinct keys from 0 in ascending order."""
    return global_rank(df.select(key).distinct(), [key], index_col)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def is_among_lowest_digests(
    df: DataFrame, digest: Column, sample_size_fn: Callable[[int], int]
) -> Column:
    """Return a predicate that matches exactly the lowest `sample_size_fn(n)` of the n distinct hex digests.

    The threshold is found by counting digests per prefix. The predicate is a simple comparison, so it
    selects an exact-size random sample from any table with the key, without a sort or a join.
    """
    digests = materialize(df.distinct().select(digest.alias("digest")))

    def count_child_prefixes(prefix: str) -> list:
        child_prefix = substring("digest", 1, len(prefix) + _HEX_DIGITS)
        return sorted(
            digests.filter(col("digest").startswith(prefix))
            .groupBy(child_prefix)
            .count()
            .collect()
        )

    prefix_counts = count_child_prefixes("")
    total = sum(count for _, count in prefix_counts)
    remaining = min(sample_size_fn(total), total)
    if remaining <= 0:
        return lit(False)
    while True:
        # Include whole prefixes up to the one containing the threshold, then subdivide that prefix.
        for prefix, count in prefix_counts:
            if count >= remaining:
                break
            remaining -= count
        if count == remaining or len(prefix) == _DIGEST_DIGITS:
            return substring(digest, 1, len(prefix)) <= prefix
        prefix_counts = count_child_prefixes(prefix)


class Distribution(NamedTuple):
    """Summary statistics for one group, as returned by `describe_distribution`."""

    count: int
    mean: float
    maximum: float
    quantiles: list[float]


class _ValueRange(NamedTuple):
    """An inclusive range of one group's values. Both `low` and `high` occur in the data."""

    group: Hashable
    low: float
    high: float


def describe_distribution(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[Fraction],
    by: Column | str | None = None,
) -> dict[Hashable, Distribution]:
    """Compute summary statistics and exact, linearly interpolated quantiles for a small number of groups.

    Spark's `percentile` gathers all distinct values in one task. Here each pass instead builds histograms
    around the target ranks, which takes two to four scans and shuffles only per-bin aggregates.
    If `by` is omitted, the only group key is `None`. Null values are ignored.
    """
    group_key = col(by) if isinstance(by, str) else lit(by)
    values = (
        df.select(group_key, col(value_col).cast("double"))
        .toDF("group", "value")
        .filter(isnotnull("value"))
    )
    group_stats = (
        values.groupBy("group")
        .agg(F.count("*"), avg("value"), F.min("value"), F.max("value"))
        .collect()
    )
    # Maps (group, target rank) to (value range containing that rank, rank within the range).
    searches = {}
    for group, count, _, low, high in group_stats:
        if not math.isfinite(high - low):
            raise ValueError(f"'{value_col}' must be finite to have quantiles")
        for p in probabilities:
            for rank in math.floor((count - 1) * p), math.ceil((count - 1) * p):
                searches[group, rank] = _ValueRange(group, low, high), rank
    while intervals := list(
        {interval for interval, _ in searches.values() if interval.low < interval.high}
    ):
        bins = _compute_histograms(values, intervals)
        searches = {
            key: _find_bin(interval, rank, bins.get(interval, []))
            for key, (interval, rank) in searches.items()
        }

    def interpolate_quantile(group: Hashable, rank: Fraction) -> float:
        lower, upper = (
            searches[group, index][0].low
            for index in (math.floor(rank), math.ceil(rank))
        )
        return lower + (upper - lower) * float(rank % 1)

    return {
        group: Distribution(
            count,
            mean,
            high,
            [interpolate_quantile(group, (count - 1) * p) for p in probabilities],
        )
        for group, count, mean, _, high in group_stats
    }


def _compute_histograms(
    values: DataFrame, intervals: list[_ValueRange]
) -> dict[_ValueRange, list[tuple[int, float, float]]]:
    """Return each interval's non-empty bins as (count, low, high), in ascending order. Intervals must be disjoint."""
    value = col("value")
    interval_idx = coalesce(
        *(
            when(
                col("group").eqNullSafe(interval.group)
                & value.between(interval.low, interval.high),
                i,
            )
            for i, interval in enumerate(intervals)
        )
    )
    low = array_literal([interval.low for interval in intervals])[col("span")]
    width = array_literal([interval.high - interval.low for interval in intervals])[
        col("span")
    ]
    bin_stats = (
        values.select(interval_idx.alias("span"), "value")
        .filter(isnotnull("span"))
        .groupBy("span", floor((value - low) / width * _BINS))
        .agg(F.count("*"), F.min(value), F.max(value))
    )
    bins = defaultdict(list)
    for i, _, *stats in sorted(bin_stats.collect()):
        bins[intervals[i]].append(stats)
    return bins


def _find_bin(
    interval: _ValueRange, rank: int, bins: list[tuple[int, float, float]]
) -> tuple[_ValueRange, int]:
    """Return the bin containing the given rank of `interval`, and the rank within that bin."""
    for count, low, high in bins:
        if rank < count:
            return _ValueRange(interval.group, low, high), rank
        rank -= count
    return interval, rank
