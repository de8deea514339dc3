"""Compare multiple rankings on the same evaluation set from `build_evaluation_cells`."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, lit, zeroifnull

from thawline import defaults
from thawline.operators import answers, metrics, recommenders
from thawline.operators.factors import fill_missing_vectors
from thawline.operators.ordering import global_rank
from thawline.operators.sampling import get_seen_cells
from thawline.operators.scoring import top_docs
from thawline.session import run_concurrently
from thawline.sources.scratch import materialize
from thawline.sources.tables import create_local_dataframe


def question_count_sweep(
    eval_cells: DataFrame,
    factors: DataFrame,
    question_counts: Sequence[int],
    cutoffs: Sequence[int] = defaults.CUTOFFS,
) -> DataFrame:
    """Aggregate `hits` and `users_hit` by questionnaire length and cutoff. All lengths are ranked in one pass."""
    keys = ("n_questions", "user_id")
    projections = answers.shortened(
        answers.compute_answer_projections(get_seen_cells(eval_cells), factors),
        question_counts,
    )
    ranking = top_docs(
        answers.compute_stratified_answers(projections, pools="n_questions"),
        factors,
        max(cutoffs),
        keys=keys,
    )
    totals = (
        metrics.hits_at_k(
            metrics.label_recommendations(ranking, eval_cells), cutoffs, keys
        )
        .groupBy("n_questions", "k")
        .agg(F.sum("hits").alias("hits"), count_if(col("hits") > 0).alias("users_hit"))
    )
    grid = create_local_dataframe(
        eval_cells.sparkSession,
        product(question_counts, cutoffs),
        "n_questions int, k int",
    )
    return grid.join(totals, ["n_questions", "k"], "left").fillna(0)


def compare_with_popularity(
    train: DataFrame,
    eval_cells: DataFrame,
    factors: DataFrame,
    cutoffs: Sequence[int] = defaults.CUTOFFS,
) -> DataFrame:
    """Compare per-user questionnaire hits with an edit-popularity baseline on the unseen docs in `factors`."""
    seen = get_seen_cells(eval_cells)
    max_k = max(cutoffs)

    def rank_by_popularity() -> DataFrame:
        # Model popularity as a single-topic factor model so the scorer can exclude any number of seen docs.
        edit_counts = train.groupBy("doc_id").agg(
            array(F.sum("edits").cast("double")).alias("vec")
        )
        docs = materialize(fill_missing_vectors(factors, edit_counts, "doc_id", 1))
        ranked = global_rank(docs, [col("vec")[0].desc(), "doc_id"], "place")
        users = materialize(seen.groupBy("user_id").count()).withColumn(
            "vec", array(lit(1.0))
        )
        # All users share one ranking, so none needs more candidates than max_k plus their excluded docs.
        n_candidates = max_k + users.agg(zeroifnull(F.max("count"))).first()[0]
        return top_docs(
            users, ranked.filter(col("place") < n_candidates), max_k, excluded=seen
        )

    rankings = run_concurrently(
        eval_cells.sparkSession,
        lambda: recommenders.recommend_from_answers(
            seen, factors, max_k, stratify=False, skip_seen=True
        ),
        rank_by_popularity,
    )
    comparison = metrics.compare_hits(
        *(metrics.label_recommendations(ranking, eval_cells) for ranking in rankings),
        cutoffs
    )
    return comparison.withColumnsRenamed(
        {"first_hits": "questionnaire_hits", "second_hits": "popularity_hits"}
    )


def popularity_recall_interval(
    train: DataFrame,
    test: DataFrame,
    holdout: DataFrame,
    k: int = max(defaults.CUTOFFS),
) -> DataFrame:
    """Return one row with the mean recall of the `k` most edited docs and a bootstrap interval over users."""
    popular_docs = create_local_dataframe(
        test.sparkSession,
        zip(recommenders.get_most_edited(train, test, k)),
        "doc_id long",
    )
    labelled = holdout.join(popular_docs.withColumn("hit", lit(1)), "doc_id", "left")
    recalls = labelled.groupBy("user_id").agg(avg(zeroifnull("hit")).alias("recall"))
    interval = metrics.bootstrap_interval(recalls, "recall").drop("total", "sd")
    return interval.withColumnsRenamed({"n": "n_users", "mean": "recall_mean"})
