"""Answers to the questionnaire, as (`user_id`, `vec`) with one entry per question.

Editors' answers are derived from their edit history; new users' answers come from their replies.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    sequence,
    signum,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from thawline import defaults
from thawline.functions.vectors import SCORE_DECIMALS, array_literal, multiply_by_matrix
from thawline.operators.factors import round_factors, explode_topics, weighted_sums
from thawline.operators.joins import semi_join_ids
from thawline.operators.ordering import describe_distribution
from thawline.operators.questions import BOTTOM, TOP, pole_vectors
from thawline.sources.scratch import materialize


def project_edits(interactions: DataFrame, factors: DataFrame) -> DataFrame:
    """Sum each user's doc vectors, weighted by edit count."""
    return weighted_sums(
        interactions, factors, on="doc_id", by="user_id", weight="edits"
    )


def compute_answer_projections(
    interactions: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return the output of `project_edits`, rounded for stable comparison with bin boundaries."""
    return round_factors(project_edits(interactions, factors))


def compute_sign_answers(projections: DataFrame) -> DataFrame:
    """Map each projection's sign to a yes (1), no (-1) or neutral (0) answer."""
    return projections.withColumn("vec", transform("vec", signum))


def level_quantiles(levels: int) -> list[Fraction]:
    """Return quantile probabilities for equal-frequency levels. An even count is rounded up to add a neutral level."""
    if levels < 2:
        raise ValueError(f"answers need at least two levels, not {levels}")
    n_bins = levels // 2 * 2 + 1
    return [Fraction(i, n_bins) for i in range(1, n_bins)]


def compute_stratified_answers(
    projections: DataFrame,
    levels: int = defaults.ANSWER_LEVELS,
    *,
    pools: str | None = None,
    whole_steps: bool = False,
) -> DataFrame:
    """Bin projections into zero-based, equal-frequency `levels` and set `vec` to the levels scaled to [-1, 1].

    All users and questions share one set of exact bin boundaries, or one per value of the integer column
    `pools`. `whole_steps` reproduces results computed with integer division: boundaries at whole percentiles,
    and answers of -1, 0 and 1 only.
    """
    probabilities = level_quantiles(levels)
    if whole_steps:
        probabilities = [
            Fraction(int(100 * probability), 100) for probability in probabilities
        ]
    projections = materialize(projections)
    group_key = col(pools) if pools else lit(0)
    distributions = describe_distribution(
        explode_topics(projections), "weight", probabilities, by=group_key
    )
    boundaries = map_from_arrays(
        array_literal(list(distributions), "long"),
        array_literal(
            np.round(
                [dist.quantiles for dist in distributions.values()], SCORE_DECIMALS
            ),
            "array<double>",
        ),
    )
    neutral_level = len(probabilities) // 2

    def to_level(projection: Column) -> Column:
        return size(
            F.filter(boundaries[group_key], lambda boundary: boundary < projection)
        )

    def to_answer(level: Column) -> Column:
        answer = (level - neutral_level) / neutral_level
        return floor(answer).cast("double") if whole_steps else answer

    binned = projections.withColumn("levels", transform("vec", to_level))
    return binned.withColumn("vec", transform("levels", to_answer))


def approx_answer_cuts(
    projections: DataFrame, levels: int = defaults.ANSWER_LEVELS, accuracy: int = 10_000
) -> DataFrame:
    """Estimate boundaries (`cut_no`, `pool_size`, `cut_value`) in one pass with relative rank error <= 1/`accuracy`."""
    probabilities = [float(probability) for probability in level_quantiles(levels)]
    stats = explode_topics(projections).agg(
        count("*").alias("pool_size"),
        percentile_approx("weight", probabilities, accuracy).alias("cuts"),
    )
    numbered = stats.select(
        explode(sequence(lit(1), lit(len(probabilities)))).alias("cut_no"), "*"
    )
    return numbered.select(
        "cut_no", "pool_size", get("cuts", col("cut_no") - 1).alias("cut_value")
    )


def shortened(projections: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Truncate each user's projections to each questionnaire length, with one row per `n_questions` value."""
    exploded = projections.withColumn(
        "n_questions", explode(array_literal(lengths, "int"))
    )
    return exploded.withColumn("vec", F.slice("vec", 1, "n_questions"))


def answers_majority(
    interactions: DataFrame, poles: DataFrame, n_topics: int
) -> DataFrame:
    """Count edited docs in each pole (`n_top`, `n_bottom`) per user and topic, and answer by majority vote."""
    votes = (
        semi_join_ids(interactions, poles, "doc_id")
        .join(poles, "doc_id")
        .groupBy("user_id", "topic")
        .agg(
            struct(
                *(
                    count_if(col("side") == side).cast("int").alias(side)
                    for side in (TOP, BOTTOM)
                )
            ).alias("tally")
        )
    )
    vote_maps = votes.groupBy("user_id").agg(
        map_from_entries(collect_list(struct("topic", "tally"))).alias("of")
    )
    users = interactions.select("user_id").distinct().join(vote_maps, "user_id", "left")
    user_topics = users.withColumn(
        "topic", explode(array_literal(range(n_topics), "int"))
    )
    counts = [
        zeroifnull(col("of")[col("topic")][side]).alias(f"n_{side}")
        for side in (TOP, BOTTOM)
    ]
    answer = signum(col("n_top") - col("n_bottom")).cast("int")
    return user_topics.select("user_id", "topic", *counts).withColumn("answer", answer)


def reply_rejection_reason(n_questions: int) -> Column:
    """Return the reason a reply is rejected, or null if it is valid."""
    return (
        when(
            isnull("question") | ~col("question").between(0, n_questions - 1),
            "unknown_question",
        )
        .when(isnull("rating"), "skipped")
        .when(
            ~col("rating").between(-defaults.MAX_RATING, defaults.MAX_RATING),
            "rating_out_of_range",
        )
    )


def get_latest_valid_replies(replies: DataFrame, n_questions: int) -> DataFrame:
    """Return the latest valid reply per user and question, breaking timestamp ties by highest `reply_id`."""
    valid = replies.filter(isnull(reply_rejection_reason(n_questions)))
    latest = valid.groupBy("user_id", "question").agg(
        F.max(struct("replied_at", "reply_id", "rating")).alias("last")
    )
    return latest.select("user_id", "question", "last.*")


def replies_to_answers(latest_replies: DataFrame, n_questions: int) -> DataFrame:
    """Build answers from `get_latest_valid_replies`, scaling ratings to [-1, 1]. Unanswered questions get 0."""
    answer = struct("question", col("rating") / defaults.MAX_RATING)
    by_user = latest_replies.groupBy("user_id").agg(
        map_from_entries(collect_list(answer)).alias("given")
    )
    questions = array_literal(range(n_questions), "int")
    return by_user.select(
        "user_id",
        transform(questions, lambda q: zeroifnull(col("given")[q])).alias("vec"),
    )


def answer_profiles(
    answers: DataFrame, poles: DataFrame, factors: DataFrame
) -> DataFrame:
    """Build latent profiles by summing the centroids of the chosen poles, weighted by answer magnitude."""
    means = (
        explode_topics(pole_vectors(poles, factors), "dim")
        .groupBy("side", "topic", "dim")
        .avg("weight")
        .collect()
    )
    n_topics, dims = (
        1 + max((row[field] for row in means), default=-1) for field in ("topic", "dim")
    )
    centroids = np.zeros((2 * n_topics, dims))
    for side, topic, dim, mean in means:
        centroids[topic if side == TOP else n_topics + topic, dim] = mean
    pole_weights = concat(
        transform("vec", lambda answer: greatest(answer, lit(0.0))),
        transform("vec", lambda answer: greatest(-answer, lit(0.0))),
    )
    return answers.select(
        "user_id", multiply_by_matrix(pole_weights, centroids).alias("vec")
    )
