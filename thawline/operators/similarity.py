"""Mean cosine similarity within and between sets of docs, in time linear in the set sizes.

The sum of all pairwise cosines equals the inner product of the summed unit vectors, so no cross join is
needed. A zero vector has cosine 0 with every vector and still counts towards the set size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    col,
    count,
    count_if,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from thawline.functions.vectors import dot, squared_norm, unit, vector_sum
from thawline.operators.factors import get_vector_size
from thawline.operators.joins import join_by_key, semi_join_ids
from thawline.operators.questions import TOP


def intra_set_similarity(
    members: DataFrame, factors: DataFrame, group_col: str
) -> DataFrame:
    """Return `n_docs` and the mean cosine per set of distinct (`group_col`, `doc_id`) rows; null for a single doc."""
    sets = _sum_unit_vectors(members, factors, [group_col])
    return sets.select(
        group_col,
        col("set.n").alias("n_docs"),
        _mean_intra_set_cosine(col("set")).alias("similarity"),
    )


def inter_set_similarity(
    members: DataFrame, factors: DataFrame, group_col: str, is_first: Column
) -> DataFrame:
    """Split each set in two by the predicate `is_first`, and compare the subsets.

    Returns their sizes, the mean cosine within each, and `across`, the mean cosine between them.
    """
    subsets = _sum_unit_vectors(
        members.withColumn("is_first", is_first), factors, [group_col, "is_first"]
    )
    paired = subsets.groupBy(group_col).agg(
        any_value(when(col("is_first"), col("set")), True).alias("one"),
        any_value(when(~col("is_first"), col("set")), True).alias("other"),
    )
    first, second = col("one"), col("other")
    return paired.select(
        group_col,
        first.n.alias("n_first"),
        second.n.alias("n_second"),
        _mean_intra_set_cosine(first).alias("within_first"),
        _mean_intra_set_cosine(second).alias("within_second"),
        _clip_cosine(dot(first.total, second.total) / first.n / second.n).alias(
            "across"
        ),
    )


def topic_cohesion(poles: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute the mean cosine within and between each topic's two poles, using the doc vectors in `factors`."""
    similarities = inter_set_similarity(
        poles, semi_join_ids(factors, poles, "doc_id"), "topic", col("side") == TOP
    )
    return similarities.select(
        "topic",
        col("within_first").alias("top_cohesion"),
        col("within_second").alias("bottom_cohesion"),
        ((col("within_first") + col("within_second")) / 2).alias("cohesion"),
        col("across").alias("cross_similarity"),
    )


def sparse_cohesion(poles: DataFrame, matrix: DataFrame) -> DataFrame:
    """Return (`topic`, `cohesion`) as in `topic_cohesion`, with docs as sparse matrix rows; a missing row is zero."""
    cells = semi_join_ids(
        matrix.withColumnRenamed("row_id", "doc_id").filter(col("value") != 0),
        poles,
        "doc_id",
    )
    norms = cells.groupBy("doc_id").agg(sqrt(F.sum(col("value") ** 2)).alias("length"))
    entries = join_by_key(cells, norms, "doc_id").join(poles, "doc_id")
    normalised = col("value") / col("length")
    per_column = entries.groupBy("topic", "side", "col_id").agg(
        (F.sum(normalised) ** 2 - F.sum(normalised**2)).alias("products")
    )
    products = per_column.groupBy("topic", "side").agg(
        F.sum("products").alias("products")
    )
    sets = (
        poles.groupBy("topic", "side")
        .agg(count("*").alias("n"))
        .join(products, ["topic", "side"], "left")
    )
    mean_cosine = try_divide(zeroifnull("products"), col("n") * (col("n") - 1))
    return sets.groupBy("topic").agg(avg(_clip_cosine(mean_cosine)).alias("cohesion"))


def _sum_unit_vectors(
    members: DataFrame, factors: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate each group into a struct `set`: its size, its count of nonzero vectors and its unit vector sum."""
    unit_vectors = factors.select(
        "doc_id",
        unit("vec").alias("direction"),
        (squared_norm("vec") > 0).alias("pointing"),
    )
    summary = struct(
        count("*").alias("n"),
        count_if("pointing").alias("pointing"),
        vector_sum("direction", get_vector_size(factors))
        .cast("array<double>")
        .alias("total"),
    )
    return (
        join_by_key(members, unit_vectors, "doc_id")
        .groupBy(*group_cols)
        .agg(summary.alias("set"))
    )


def _mean_intra_set_cosine(summary: Column) -> Column:
    return _clip_cosine(
        try_divide(
            squared_norm(summary.total) - summary.pointing,
            summary.n * (summary.n - 1.0),
        )
    )


def _clip_cosine(value: Column) -> Column:
    """Clip a mean cosine to [-1, 1] to guard against rounding error."""
    return when(F.abs(value) > 1, signum(value)).otherwise(value)
