"""Queries that generate recommendations with each method and evaluate them against held-out edits."""

from pyspark.sql import DataFrame, SparkSession

from thawline import defaults
from thawline.operators import comparisons, metrics, monitoring, recommenders, sampling
from thawline.operators.answers import project_edits
from thawline.operators.cleaning import with_titles
from thawline.operators.cluster_search import approx_top_docs
from thawline.operators.sampling import get_seen_cells
from thawline.plans import evaluation, study
from thawline.queries.common import (
    build_raw_cells,
    build_embedded_cells,
    split_for_evaluation,
)
from thawline.sources.page_views import viewed_titles
from thawline.sources.scratch import frees_unread_tables, materialize, new_scratch_path
from thawline.sources.tables import Inputs

QUESTION_COUNTS = (5, 10, 20, 50)


def edit_popularity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all documents by their edit count among training users."""
    split_cells = sampling.split_users(
        materialize(build_raw_cells(Inputs(spark, input_dir)))
    )
    return recommenders.edit_popularity(
        sampling.select_split(split_cells, sampling.TRAIN),
        sampling.select_split(split_cells, sampling.TEST),
    )


def view_popularity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each page view snapshot into a ranking of documents in the edit matrix."""
    inputs = Inputs(spark, input_dir)
    resolved_views = recommenders.resolve_views(
        viewed_titles(inputs["page_views"]), inputs["articles"], build_raw_cells(inputs)
    )
    return recommenders.view_popularity(resolved_views)


@frees_unread_tables
def recommend_popular(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend the most-edited unseen documents to each evaluated user, labelled as hits or misses."""
    split = split_for_evaluation(build_raw_cells(Inputs(spark, input_dir)))
    ranking = recommenders.recommend_popular(
        split.holdout, recommenders.get_most_edited(split.train, split.test)
    )
    return metrics.label_recommendations(ranking, split.trial())


@frees_unread_tables
def recommend_from_answers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return questionnaire recommendations for each evaluated user, labelled as hits or misses."""
    inputs = Inputs(spark, input_dir)
    eval_cells = split_for_evaluation(build_embedded_cells(inputs)).trial()
    ranking = recommenders.recommend_from_answers(
        get_seen_cells(eval_cells), inputs["doc_vectors"]
    )
    return metrics.label_recommendations(ranking, eval_cells)


@frees_unread_tables
def recommend_from_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return recommendations from each evaluated user's binary answer profile, labelled as hits or misses."""
    inputs = Inputs(spark, input_dir)
    eval_cells = split_for_evaluation(build_embedded_cells(inputs)).trial()
    ranking = recommenders.recommend_from_profiles(
        get_seen_cells(eval_cells), inputs["doc_vectors"]
    )
    return metrics.label_recommendations(ranking, eval_cells)


@frees_unread_tables
def recommend_collaborative(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return collaborative filtering recommendations for each evaluated user, labelled as hits or misses."""
    split = split_for_evaluation(build_raw_cells(Inputs(spark, input_dir)))
    return metrics.label_recommendations(*evaluation.collaborative_ranking(*split))


def recommend_newcomers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend articles to each new user who replied to the questionnaire."""
    inputs = Inputs(spark, input_dir)
    ranking = recommenders.recommend_newcomers(inputs["replies"], inputs["doc_vectors"])
    return with_titles(ranking, inputs["articles"]).select(
        "user_id", "pos", "doc_id", "title", "score"
    )


def approx_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend documents each user has not edited, probing clusters to avoid scoring every document."""
    inputs = Inputs(spark, input_dir)
    cells = materialize(build_embedded_cells(inputs))
    vectors = inputs["doc_vectors"]
    return approx_top_docs(
        project_edits(cells, vectors), vectors, defaults.LIST_LENGTH, excluded=cells
    )


@frees_unread_tables
def evaluate_questionnaire(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-user precision@k and recall@k for the questionnaire with seven answer levels."""
    return _evaluate_questionnaire(Inputs(spark, input_dir), stratify=True)


@frees_unread_tables
def evaluate_questionnaire_unstratified(
    spark: SparkSession, input_dir: str
) -> DataFrame:
    """Compute mean precision@k and recall@k for the questionnaire with continuous answers."""
    return metrics.metric_summary(
        _evaluate_questionnaire(Inputs(spark, input_dir), stratify=False)
    )


@frees_unread_tables
def evaluate_edit_popularity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean precision@k and recall@k for the edit popularity baseline."""
    split = split_for_evaluation(build_raw_cells(Inputs(spark, input_dir)))
    return metrics.metric_summary(
        evaluation.evaluate_edit_popularity(*split, new_scratch_path(spark, "metrics"))
    )


@frees_unread_tables
def evaluate_view_popularity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-user precision@k and recall@k for the view popularity baseline."""
    inputs = Inputs(spark, input_dir)
    split = split_for_evaluation(build_raw_cells(inputs))
    output_dir = new_scratch_path(spark, "metrics")
    return evaluation.evaluate_view_popularity(
        inputs["page_views"],
        inputs["articles"],
        split.docs(),
        split.test,
        split.holdout,
        output_dir,
    )


@frees_unread_tables
def evaluate_collaborative(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean precision@k and recall@k for collaborative filtering."""
    split = split_for_evaluation(build_raw_cells(Inputs(spark, input_dir)))
    return metrics.metric_summary(
        evaluation.evaluate_collaborative(*split, new_scratch_path(spark, "metrics"))
    )


@frees_unread_tables
def tune_collaborative(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tune collaborative filtering on the training users, reporting each configuration's recall and which to use."""
    split_cells = sampling.split_users(
        materialize(build_raw_cells(Inputs(spark, input_dir)))
    )
    return evaluation.tune_collaborative(
        sampling.select_split(split_cells, sampling.TRAIN),
        new_scratch_path(spark, "tuning"),
    )


def evaluate_newcomers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate questionnaire and popularity recommendations against new users' actual edits, per user and cutoff."""
    inputs = Inputs(spark, input_dir)
    output_dir = new_scratch_path(spark, "metrics")
    return evaluation.evaluate_newcomers(
        inputs["replies"], build_raw_cells(inputs), inputs["doc_vectors"], output_dir
    )


@frees_unread_tables
def chance_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the expected hit count of random recommendations, per user and cutoff."""
    split = split_for_evaluation(build_raw_cells(Inputs(spark, input_dir)))
    return metrics.random_baseline(get_seen_cells(split.trial()), split.docs().count())


@frees_unread_tables
def question_count_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count recommendation hits for each questionnaire length in `QUESTION_COUNTS`."""
    inputs = Inputs(spark, input_dir)
    eval_cells = split_for_evaluation(build_embedded_cells(inputs)).trial()
    return comparisons.question_count_sweep(
        eval_cells, inputs["doc_vectors"], QUESTION_COUNTS
    )


@frees_unread_tables
def compare_recommenders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the users for whom the questionnaire outperforms, ties or underperforms the edit popularity baseline."""
    inputs = Inputs(spark, input_dir)
    split = split_for_evaluation(build_embedded_cells(inputs))
    return comparisons.compare_with_popularity(
        split.train, split.trial(), inputs["doc_vectors"]
    )


def recommendation_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the catalogue coverage of the questionnaire's recommendations."""
    n_docs = Inputs(spark, input_dir)["doc_vectors"].count()
    return monitoring.recommendation_coverage(
        recommend_from_answers(spark, input_dir), n_docs
    )


@frees_unread_tables
def bootstrap_recall_interval(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for the mean recall of the edit popularity baseline."""
    return comparisons.popularity_recall_interval(
        *split_for_evaluation(build_raw_cells(Inputs(spark, input_dir)))
    )


def offline_experiment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the full offline experiment from the raw tables, comparing both questionnaires with the three baselines."""
    return study.offline_experiment(spark, input_dir, new_scratch_path(spark, "study"))


def _evaluate_questionnaire(inputs: Inputs, stratify: bool) -> DataFrame:
    _, test, holdout = split_for_evaluation(build_embedded_cells(inputs))
    output_dir = new_scratch_path(inputs.spark, "metrics")
    return evaluation.evaluate_questionnaire(
        test, holdout, inputs["doc_vectors"], output_dir, stratify=stratify
    )
