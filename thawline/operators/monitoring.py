"""Monitoring metrics for a live questionnaire: reply statistics, agreement with edits and catalogue coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    get,
    stddev_samp,
)

from thawline import defaults
from thawline.functions.vectors import array_literal
from thawline.operators.answers import (
    compute_answer_projections,
    get_latest_valid_replies,
)
from thawline.operators.joins import semi_join_ids


def question_reply_report(replies: DataFrame, n_questions: int) -> DataFrame:
    """Count the users who reached and answered each question, and summarise their latest ratings.

    A question that is often skipped or rated neutral does not distinguish newcomers and can be dropped.
    """
    in_range = replies.filter(col("question").between(0, n_questions - 1))
    reach_counts = in_range.groupBy("question").agg(
        count_distinct("user_id").alias("n_reached")
    )
    rating_stats = (
        get_latest_valid_replies(replies, n_questions)
        .groupBy("question")
        .agg(
            count("*").alias("n_answered"),
            avg((col("rating") == 0).cast("int")).alias("neutral_share"),
            avg("rating").alias("rating_mean"),
            stddev_samp("rating").alias("rating_sd"),
        )
    )
    return reach_counts.join(rating_stats, "question", "left").fillna({"n_answered": 0})


def reply_agreement(
    latest_replies: DataFrame, cells: DataFrame, factors: DataFrame
) -> DataFrame:
    """Compute, per question, the fraction of users whose rating has the same sign as their edit projection.

    Offline evaluation derives answers from edits, and this measures how well they approximate real
    replies. Only users with both a non-zero rating and a non-zero projection are counted.
    """
    projections = compute_answer_projections(
        semi_join_ids(cells, latest_replies, "user_id"), factors
    )
    product = (col("rating") * get("vec", "question")).alias("product")
    non_neutral = (
        latest_replies.join(projections, "user_id")
        .select("question", product)
        .filter(col("product") != 0)
    )
    return non_neutral.groupBy("question").agg(
        count("*").alias("n_users"),
        avg((col("product") > 0).cast("int")).alias("agreement"),
    )


def recommendation_coverage(
    ranking: DataFrame, n_docs: int, cutoffs: Sequence[int] = defaults.CUTOFFS
) -> DataFrame:
    """Compute the distinct recommended doc count, catalogue coverage and maximum users per doc at each cut-off.

    Precision alone would reward recommending the same few articles to every newcomer.
    """
    top_k = ranking.withColumn("k", explode(array_literal(cutoffs, "int"))).filter(
        col("pos") <= col("k")
    )
    return (
        top_k.groupBy("k", "doc_id")
        .count()
        .groupBy("k")
        .agg(
            count("*").alias("n_docs"),
            (count("*") / n_docs).alias("doc_share"),
            F.max("count").alias("most_users"),
        )
    )
