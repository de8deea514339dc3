"""Exact prefix and positional filters (Xiao et al., 2008) for similar sets that mostly fall below the threshold.

Texts from one template share most MinHash tokens, so chosen-path trees cannot separate them, but their
rare shingles can. With shingles sorted by ascending frequency, two sets have no overlap before their
first common shingle. To meet the threshold, both must therefore have enough shingles after it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, every, expr, row_number

from thawline.operators.joins import join_by_key
from thawline.operators.ordering import exact
from thawline.sources.scratch import materialize


def group_by_rare_shingles(shingles: DataFrame, threshold: float) -> DataFrame:
    """Build candidate groups (`group`, `id`, `size`, `passive`) from sets that share a rare shingle.

    `shingles` is a materialized table with one row per `shingle` of each set (`id`, `variant`, `size`).
    Any two sets with a Jaccard similarity of at least `threshold` share a group, identified by its
    smallest id, in which at most one of them is `passive`. A passive set has too many unshared
    shingles to match anything but a smaller set.
    """
    exact_threshold = exact(threshold)
    doc_frequencies = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    suffix_window = Window.partitionBy("id", "variant").orderBy(
        desc("holders"), desc("shingle")
    )
    shared_shingles = join_by_key(shingles, doc_frequencies, "shingle").withColumn(
        "rest", row_number().over(suffix_window)
    )

    # Maximum size of a set that can meet the threshold if this is the first common shingle.
    max_match_size = expr(
        f"rest * {exact_threshold.numerator + exact_threshold.denominator}BD div {exact_threshold.numerator} - size"
    )
    prefixes = materialize(
        shared_shingles.filter(col("rest") <= max_match_size).select(
            "shingle", "id", "size", max_match_size.alias("reach")
        )
    )
    size_bounds = prefixes.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.max("reach").alias("furthest")
    )
    can_match = (col("smallest") <= col("reach")) & (col("size") <= col("furthest"))
    candidates = materialize(
        join_by_key(prefixes, size_bounds, "shingle")
        .filter(can_match)
        .select(prefixes.columns)
    )

    group_ids = (
        candidates.groupBy("shingle")
        .agg(F.min("id").alias("group"), F.max("id").alias("last"))
        .filter("group < last")
    )
    members = join_by_key(candidates, group_ids, "shingle").groupBy("group", "id")
    return members.agg(
        F.max("size").alias("size"), every(col("reach") < col("size")).alias("passive")
    )
