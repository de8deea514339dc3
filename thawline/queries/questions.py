"""Queries that build the questionnaire, measure topic cohesion and compute user answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, posexplode, signum

from thawline.functions.vectors import round_double
from thawline.operators import answers, monitoring, questions, similarity, terms
from thawline.operators.cleaning import interaction_matrix
from thawline.operators.factors import (
    get_vector_size,
    truncate_topics,
    round_factors,
    explode_topics,
)
from thawline.plans import questionnaire, study
from thawline.queries.common import (
    build_raw_cells,
    build_embedded_cells,
    split_for_evaluation,
)
from thawline.sources.scratch import frees_unread_tables, materialize, new_scratch_path
from thawline.sources.tables import Inputs

SERVED_QUESTIONS = 20
COHESION_DIMS = 20


def topic_poles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each topic's poles (its highest- and lowest-weighted documents) with weights and titles."""
    inputs = Inputs(spark, input_dir)
    return questions.with_pole_titles(
        questions.topic_poles(inputs["doc_vectors"]), inputs["articles"]
    )


def avoid_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the documents excluded from recommendations because they appear in the questionnaire."""
    return questions.build_exclusion_list(topic_poles(spark, input_dir))


def build_questionnaire(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one question per topic, offering a choice between its top and bottom articles."""
    inputs = Inputs(spark, input_dir)
    return questionnaire.write_questionnaire(
        inputs["doc_vectors"], inputs["articles"], new_scratch_path(spark, "questions")
    )


def export_serving_bundle(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the serving bundle for the online questionnaire and read it back."""
    inputs = Inputs(spark, input_dir)
    output_dir = new_scratch_path(spark, "bundle")
    questionnaire.export_serving_bundle(
        inputs["doc_vectors"],
        inputs["articles"],
        output_dir,
        n_questions=SERVED_QUESTIONS,
    )
    return questionnaire.read_serving_bundle(spark, output_dir)


def log_to_questionnaire(spark: SparkSession, input_dir: str) -> DataFrame:
    """Learn a questionnaire from the raw revision log and term counts, and return its topic poles."""
    return study.log_to_questionnaire(
        spark, input_dir, new_scratch_path(spark, "study")
    )


def compare_topic_models(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare questions learned from terms, edits and both by their cohesion in term space and user space."""
    return study.compare_topic_models(
        spark, input_dir, new_scratch_path(spark, "study")
    )


def topic_keywords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ranked keywords for each side of each topic."""
    inputs = Inputs(spark, input_dir)
    keyword_scores = questions.topic_keywords(
        terms.tf_idf(inputs["term_counts"]), inputs["doc_vectors"]
    )
    keywords = terms.with_words(keyword_scores, inputs["vocabulary"])
    return keywords.select("topic", "side", "term_rank", "term_id", "term", "score")


def topic_cohesion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean cosine similarity within and between each topic's poles on the first `COHESION_DIMS` dimensions."""
    vectors = Inputs(spark, input_dir)["doc_vectors"]
    return similarity.topic_cohesion(
        questions.topic_poles(vectors), truncate_topics(vectors, COHESION_DIMS)
    )


def cohesion_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report overall questionnaire cohesion, with a confidence interval bootstrapped over topics."""
    vectors = Inputs(spark, input_dir)["doc_vectors"]
    return questionnaire.cohesion_report(
        vectors, vectors, new_scratch_path(spark, "cohesion")
    )


def intra_set_similarity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean pairwise cosine similarity of the documents each user edited."""
    inputs = Inputs(spark, input_dir)
    interactions = interaction_matrix(inputs["revisions"], keep_anonymous=True)
    user_similarity = similarity.intra_set_similarity(
        interactions, inputs["doc_vectors"], "user_id"
    )
    return user_similarity.withColumn("similarity", round_double(col("similarity"), 12))


@frees_unread_tables
def inter_set_similarity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean cosine similarity between each evaluated user's seen and held-out documents."""
    inputs = Inputs(spark, input_dir)
    eval_cells = split_for_evaluation(build_embedded_cells(inputs)).trial()
    user_similarity = similarity.inter_set_similarity(
        eval_cells, inputs["doc_vectors"], "user_id", ~col("held_out")
    )
    return user_similarity.select(
        "user_id", col("n_first").alias("n_seen"), col("across").alias("similarity")
    )


def answers_projection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project each user's edits onto each topic and return the projection and its sign."""
    projections = explode_topics(
        _projections(Inputs(spark, input_dir)), weight="projection"
    )
    return projections.withColumn("answer_sign", signum("projection").cast("int"))


def answers_stratified(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bin user projections into seven equal-frequency answer levels per topic."""
    stratified_answers = answers.compute_stratified_answers(
        _projections(Inputs(spark, input_dir))
    )
    exploded_answers = stratified_answers.select(
        "user_id", posexplode(arrays_zip("levels", "vec")).alias("topic", "entry")
    )
    return exploded_answers.select("user_id", "topic", "entry.*").toDF(
        "user_id", "topic", "answer_level", "answer"
    )


def approx_answer_cuts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quantile boundaries between answer levels in a single pass."""
    return answers.approx_answer_cuts(_projections(Inputs(spark, input_dir)))


def answers_majority(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each user's answer to each question from the pole in which they edited more documents."""
    inputs = Inputs(spark, input_dir)
    vectors = inputs["doc_vectors"]
    return answers.answers_majority(
        build_raw_cells(inputs),
        questions.topic_poles(vectors),
        get_vector_size(vectors),
    )


def answer_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each new user's latent profile as a sum of pole centroids weighted by their replies."""
    inputs = Inputs(spark, input_dir)
    vectors = inputs["doc_vectors"]
    n_questions = get_vector_size(vectors)
    user_answers = answers.replies_to_answers(
        answers.get_latest_valid_replies(inputs["replies"], n_questions), n_questions
    )
    return explode_topics(
        round_factors(
            answers.answer_profiles(
                user_answers, questions.topic_poles(vectors), vectors
            )
        ),
        "dim",
    )


def question_reply_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report reply counts and rating statistics for each question."""
    inputs = Inputs(spark, input_dir)
    return monitoring.question_reply_report(
        inputs["replies"], get_vector_size(inputs["doc_vectors"])
    )


def reply_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the rate of sign agreement between users' replies and their edit projections for each question."""
    inputs = Inputs(spark, input_dir)
    latest_replies = materialize(
        answers.get_latest_valid_replies(
            inputs["replies"], get_vector_size(inputs["doc_vectors"])
        )
    )
    return monitoring.reply_agreement(
        latest_replies, build_raw_cells(inputs), inputs["doc_vectors"]
    )


def _projections(inputs: Inputs) -> DataFrame:
    return answers.compute_answer_projections(
        build_raw_cells(inputs), inputs["doc_vectors"]
    )
