"""User and doc activity statistics, used to choose filtering thresholds."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    log2,
    struct,
    when,
    zeroifnull,
)

from thawline import defaults
from thawline.functions.text import month_label
from thawline.functions.vectors import round_double
from thawline.operators.cleaning import edit_month
from thawline.operators.joins import join_by_key
from thawline.operators.ordering import describe_distribution
from thawline.sources.scratch import materialize
from thawline.sources.tables import create_local_dataframe

USER, DOC = "user", "doc"


def to_bidirectional_edges(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Expand each user-doc row into one (`kind`, `id`, `partner`) edge per direction, keeping `extra_cols`."""
    edges = [
        struct(lit(kind).alias("kind"), col(src).alias("id"), col(dst).alias("partner"))
        for kind, src, dst in ((USER, "user_id", "doc_id"), (DOC, "doc_id", "user_id"))
    ]
    return df.select(inline(array(*edges)), *extra_cols)


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Filter a (`kind`, `id`) table to users or docs, renaming `id` to `user_id` or `doc_id`."""
    return (
        df.filter(col("kind") == kind)
        .drop("kind")
        .withColumnRenamed("id", f"{kind}_id")
    )


def union_users_and_docs(users: DataFrame, docs: DataFrame) -> DataFrame:
    """Union a user table and a doc table into one (`kind`, `id`) table, filling missing columns with null."""
    users, docs = (
        df.withColumnRenamed(f"{kind}_id", "id").select(lit(kind).alias("kind"), "*")
        for kind, df in ((USER, users), (DOC, docs))
    )
    return users.unionByName(docs, allowMissingColumns=True)


def activity(interactions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute total `edits` and the number of distinct `partners` per group."""
    return interactions.groupBy(*group_cols).agg(
        F.sum("edits").alias("edits"), count("*").alias("partners")
    )


def user_activity(interactions: DataFrame) -> DataFrame:
    """Count edits and distinct docs per user."""
    return activity(interactions, "user_id")


def doc_activity(interactions: DataFrame) -> DataFrame:
    """Count edits and distinct editors per doc."""
    return activity(interactions, "doc_id")


def edit_entropy(interactions: DataFrame) -> DataFrame:
    """Compute each user's activity and the `entropy`, in bits, of their edit distribution over docs.

    Entropy is low for users who mostly edit one page and high for users who edit many pages once. Neither
    pattern indicates interests, so an entropy range can be used to select users for topic fitting.
    """
    entropy = log2(F.sum("edits")) - F.sum(col("edits") * log2("edits")) / F.sum(
        "edits"
    )
    return interactions.groupBy("user_id").agg(
        F.sum("edits").alias("edits"),
        count("*").alias("partners"),
        round_double(entropy).alias("entropy"),
    )


def doc_lengths(term_counts: DataFrame) -> DataFrame:
    """Compute the word count (`n_words`) of each non-empty doc."""
    return term_counts.groupBy("doc_id").agg(F.sum("n").alias("n_words"))


def activity_profile(interactions: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Compute (`kind`, `id`, `edits`, `partners`, `n_words`) for all users and docs in one pass over `interactions`."""
    lengths = doc_lengths(term_counts).select(
        lit(DOC).alias("kind"), col("doc_id").alias("id"), "n_words"
    )
    return activity(to_bidirectional_edges(interactions, "edits"), "kind", "id").join(
        lengths, ["kind", "id"], "left"
    )


def activity_summary(profile: DataFrame) -> DataFrame:
    """Compute the count, mean, median, 90th percentile and maximum of each of the profile's five measures."""
    is_doc = col("kind") == DOC
    measures = create_map(
        when(is_doc, "doc_edits").otherwise("user_edits"),
        "edits",
        when(is_doc, "doc_editors").otherwise("user_docs"),
        "partners",
        lit("doc_words"),
        "n_words",
    )
    values = materialize(profile.select(explode(measures).alias("measure", "value")))
    distributions = describe_distribution(
        values, "value", [Fraction(1, 2), Fraction(9, 10)], by="measure"
    )
    return create_local_dataframe(
        profile.sparkSession,
        [
            (name, dist.count, dist.mean, *dist.quantiles, int(dist.maximum))
            for name, dist in distributions.items()
        ],
        "measure string, n_keys long, mean_value double, median_value double, p90_value double, max_value long",
    )


def keep_lists(
    profile: DataFrame, min_words: int = defaults.MIN_DOC_WORDS
) -> DataFrame:
    """Return the profile rows eligible for the matrix: all users, and docs with at least `min_words` words."""
    return profile.filter((col("kind") == USER) | (col("n_words") >= min_words))


def keep_list_summary(eligible: DataFrame) -> DataFrame:
    """Summarize `keep_lists` in one row: user and doc counts, and the mean edits and editors per doc."""
    is_doc = col("kind") == DOC
    return eligible.agg(
        count_if(~is_doc).alias("n_users"),
        count_if(is_doc).alias("n_docs"),
        avg(when(is_doc, col("edits"))).alias("mean_doc_edits"),
        avg(when(is_doc, col("partners"))).alias("mean_doc_editors"),
    )


def sweep_activity_caps(interactions: DataFrame, caps: Sequence[int]) -> DataFrame:
    """Report removed and retained counts for each cap on distinct docs per user.

    A doc is retained if and only if its editor with the fewest docs is, so one pass evaluates all caps.
    """
    interactions = materialize(interactions)
    users = user_activity(interactions).withColumnRenamed("partners", "reach")
    docs = (
        join_by_key(interactions, users.drop("edits"), "user_id")
        .groupBy("doc_id")
        .agg(F.min("reach").alias("reach"))
    )
    is_user = col("kind") == USER

    def summarize_cap(cap: int) -> Column:
        within_cap = col("reach") <= cap
        return struct(
            lit(cap).alias("cap"),
            count_if(is_user & ~within_cap).alias("users_removed"),
            zeroifnull(F.sum(when(~within_cap, col("edits")))).alias("edits_removed"),
            count_if(is_user & within_cap).alias("users_kept"),
            zeroifnull(F.sum(when(within_cap, col("edits")))).alias("edits_kept"),
            count_if(~is_user & within_cap).alias("docs_kept"),
        )

    return (
        union_users_and_docs(users, docs)
        .agg(array(*map(summarize_cap, caps)).alias("caps"))
        .select(inline("caps"))
    )


def monthly_sketches(revisions: DataFrame, precision: int = 13) -> DataFrame:
    """Compute each user's and doc's monthly edit count and a HyperLogLog sketch of its partners.

    A sketch has at most 2**precision registers; 13 gives a standard error of about 1.2%.
    """
    known_user_edits = revisions.filter(isnotnull("user_id"))
    monthly_counts = known_user_edits.groupBy("user_id", "doc_id", edit_month()).count()
    sketches = (
        to_bidirectional_edges(monthly_counts, "month", "count")
        .groupBy("kind", "id", "month")
        .agg(
            F.sum("count").alias("edits"),
            hll_sketch_agg("partner", precision).alias("sketch"),
        )
    )
    return sketches.withColumn("month", month_label("month"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the given monthly sketches into exact `edits` and approximate distinct `partners` counts."""
    return sketches.groupBy("kind", "id").agg(
        F.sum("edits").alias("edits"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("partners"),
    )
