"""Queries that run individual pipeline steps in isolation against the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline import defaults
from thawline.operators import (
    activity,
    cleaning,
    decomposition,
    joins,
    matrix,
    metrics,
    ordering,
    recommenders,
    sampling,
    terms,
    thresholds,
)
from thawline.operators.decomposition import explode_components
from thawline.operators.factors import explode_topics
from thawline.plans import evaluation, matrices
from thawline.queries.common import (
    build_raw_cells,
    edit_matrix,
    split_for_evaluation,
    build_doc_term_matrix,
)
from thawline.queries.recommendations import evaluate_questionnaire
from thawline.sources.page_views import viewed_titles
from thawline.sources.scratch import frees_unread_tables, materialize, new_scratch_path
from thawline.sources.tables import Inputs

_EDIT_COLUMNS = ["rev_id", "user_id", "doc_id"]


def drop_anonymous(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter out edits by anonymous users."""
    return cleaning.drop_anonymous(Inputs(spark, input_dir)["revisions"]).select(
        _EDIT_COLUMNS
    )


def drop_bots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter out edits whose user name is on the bot list."""
    inputs = Inputs(spark, input_dir)
    return cleaning.drop_bots(inputs["revisions"], inputs["bot_names"]).select(
        _EDIT_COLUMNS
    )


def keep_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep only edits to articles in the catalogue."""
    inputs = Inputs(spark, input_dir)
    return cleaning.filter_article_edits(
        inputs["revisions"], inputs["articles"]
    ).select(_EDIT_COLUMNS)


def drop_list_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter out edits to docs whose title indicates a list."""
    inputs = Inputs(spark, input_dir)
    return cleaning.drop_list_titles(inputs["revisions"], inputs["articles"]).select(
        _EDIT_COLUMNS
    )


def drop_dated_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter out edits to docs whose title indicates a dated event."""
    inputs = Inputs(spark, input_dir)
    return cleaning.drop_dated_titles(inputs["revisions"], inputs["articles"]).select(
        _EDIT_COLUMNS
    )


def keep_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep only edits by users in the training panel."""
    inputs = Inputs(spark, input_dir)
    return joins.semi_join_ids(
        inputs["revisions"], inputs.id_list("panel_users", "user_id"), "user_id"
    ).select(_EDIT_COLUMNS)


def drop_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter out edits to docs on the discard list."""
    inputs = Inputs(spark, input_dir)
    return joins.anti_join_ids(
        inputs["revisions"], inputs.id_list("discard_docs", "doc_id"), "doc_id"
    ).select(_EDIT_COLUMNS)


def interaction_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count edits per registered user and doc."""
    return build_raw_cells(Inputs(spark, input_dir))


def clean_edits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count edits per user and doc after applying the bot, catalogue and title filters."""
    inputs = Inputs(spark, input_dir)
    return cleaning.clean_edits(
        inputs["revisions"], articles=inputs["articles"], bot_names=inputs["bot_names"]
    )


def user_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count edits and distinct docs per user, before cleaning."""
    return activity.user_activity(build_raw_cells(Inputs(spark, input_dir)))


def doc_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count edits and distinct users per doc, before cleaning."""
    return activity.doc_activity(build_raw_cells(Inputs(spark, input_dir)))


def doc_lengths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the word count of each doc."""
    return activity.doc_lengths(Inputs(spark, input_dir)["term_counts"])


def keep_list_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the keep list sizes and the mean edit and editor counts of the retained docs."""
    profile = activity.activity_profile(
        clean_edits(spark, input_dir), Inputs(spark, input_dir)["term_counts"]
    )
    return activity.keep_list_summary(activity.keep_lists(profile))


def filter_min_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep the matrix cells of users with at least `MIN_USER_EDITS` edits."""
    cells = materialize(build_raw_cells(Inputs(spark, input_dir)))
    return thresholds.filter_min_activity(cells, "user_id", defaults.MIN_USER_EDITS)


def filter_max_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep the matrix cells of users with at most `MAX_USER_DOCS` docs, to exclude likely bots."""
    cells = materialize(build_raw_cells(Inputs(spark, input_dir)))
    return thresholds.filter_max_activity(cells, "user_id", defaults.MAX_USER_DOCS)


def core_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the k-core of the edit matrix, in which every user and doc meets the minimum edit count."""
    return thresholds.filter_k_core(
        materialize(build_raw_cells(Inputs(spark, input_dir)))
    )


def map_concepts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map the concept corpus's term counts from concept ids to doc ids."""
    inputs = Inputs(spark, input_dir)
    return terms.map_concepts(inputs["concept_terms"], inputs["concept_docs"])


def document_frequency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the document frequency and total occurrences of each term."""
    return terms.document_frequency(Inputs(spark, input_dir)["term_counts"])


def prune_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the vocabulary after pruning terms that are too rare or too common."""
    return terms.tf_idf(Inputs(spark, input_dir)["term_counts"]).terms


def tf_idf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute TF-IDF scores over the full corpus, including docs with no edits."""
    return terms.tf_idf(Inputs(spark, input_dir)["term_counts"]).scores


def dense_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign contiguous zero-based indices to the edited docs, ordered by id."""
    return ordering.dense_index(
        Inputs(spark, input_dir)["revisions"], "doc_id", "doc_idx"
    )


def matrix_info(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows, columns and stored values of the edit matrix."""
    return matrix.matrix_info(edit_matrix(Inputs(spark, input_dir)))


def binarize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Binarize the edit matrix, replacing each edit count with 1."""
    return matrix.binarize(edit_matrix(Inputs(spark, input_dir)))


def transpose(spark: SparkSession, input_dir: str) -> DataFrame:
    """Transpose the doc-term matrix so that rows are terms and columns are docs."""
    return matrix.transpose(
        build_doc_term_matrix(Inputs(spark, input_dir)["term_counts"])
    )


def matrix_add(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the term count matrices of the doc and concept corpora."""
    corpora = Inputs(spark, input_dir)["term_counts"], map_concepts(spark, input_dir)
    return matrix.matrix_add(
        *(matrix.as_matrix(counts, "doc_id", "term_id", "n") for counts in corpora)
    )


def matrix_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scale each column of the edit matrix to sum to 1, giving each user's share of a doc's edits."""
    cells = materialize(edit_matrix(Inputs(spark, input_dir)))
    return matrix.matrix_scale(
        cells, cells.groupBy("col_id").agg((1 / F.sum("value")).alias("factor"))
    )


def cells_to_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each doc's term counts to sparse row segments."""
    return matrix.cells_to_row_segments(
        build_doc_term_matrix(Inputs(spark, input_dir)["term_counts"])
    )


def decode_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Save the edit matrix as sparse rows, then reload it and map column indices back to doc ids and titles."""
    inputs = Inputs(spark, input_dir)
    matrix_dir = new_scratch_path(spark, "sparse-rows")
    matrices.save_sparse_rows(edit_matrix(inputs), matrix_dir)
    cells = matrices.load_sparse_cells(spark, matrix_dir).toDF(
        "user_id", "doc_id", "edits"
    )
    return cleaning.with_titles(cells, inputs["articles"]).select(
        *cells.columns, "title"
    )


@frees_unread_tables
def truncated_svd(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each term's weight in the leading singular vectors of the TF-IDF matrix."""
    scores = materialize(
        matrix.as_matrix(tf_idf(spark, input_dir), "doc_id", "term_id", "score")
    )
    svd = decomposition.truncated_svd(scores)
    return explode_components(
        svd.vectors.toDF("term_id", "vec"),
        svd.values,
        weight="weight",
        value="singular_value",
    )


@frees_unread_tables
def project_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project each user onto the singular vectors of the binarized edit matrix, skipping the first component."""
    binary_matrix = materialize(binarize(spark, input_dir))
    return explode_topics(
        decomposition.project_rows(
            binary_matrix, decomposition.truncated_svd(binary_matrix)
        ).toDF("user_id", "vec")
    )


@frees_unread_tables
def erase_holdout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove the holdout set from the test users' cells, leaving the recommender's input."""
    _, test, holdout = split_for_evaluation(build_raw_cells(Inputs(spark, input_dir)))
    return sampling.drop_holdout(test, holdout)


@frees_unread_tables
def label_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend the most viewed unseen docs to each evaluated user and label them as hits or misses."""
    inputs = Inputs(spark, input_dir)
    split = split_for_evaluation(build_raw_cells(inputs))
    latest_views = recommenders.get_latest_view_snapshot(
        viewed_titles(inputs["page_views"])
    )
    most_viewed = recommenders.get_most_viewed(
        recommenders.resolve_views(latest_views, inputs["articles"], split.docs())
    )
    return metrics.label_recommendations(
        recommenders.recommend_popular(split.holdout, most_viewed), split.trial()
    )


@frees_unread_tables
def precision_recall_at_k(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute precision@k and recall@k of the edit popularity baseline, per user and cutoff."""
    split = split_for_evaluation(build_raw_cells(Inputs(spark, input_dir)))
    return evaluation.evaluate_edit_popularity(
        *split, new_scratch_path(spark, "metrics")
    )


def metric_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean precision and recall for the seven-level questionnaire."""
    return metrics.metric_summary(evaluate_questionnaire(spark, input_dir))


def bootstrap_interval(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean edits per user, with a bootstrap confidence interval over all users."""
    return metrics.bootstrap_interval(user_activity(spark, input_dir), "edits")
