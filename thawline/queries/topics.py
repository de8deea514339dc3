"""Queries for matrix decompositions and factor models."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thawline.functions.text import month_label
from thawline.functions.vectors import round_double
from thawline.operators import als, decomposition, factors, terms
from thawline.operators.activity import union_users_and_docs
from thawline.operators.cleaning import drop_anonymous, edit_month
from thawline.operators.decomposition import explode_components
from thawline.operators.joint import batches, coverage, objective
from thawline.operators.matrix import as_matrix
from thawline.operators.sampling import USER_DOC_KEYS
from thawline.plans import matrices, topics
from thawline.queries.common import build_raw_cells, build_embedded_cells
from thawline.sources.scratch import frees_unread_tables, materialize, new_scratch_path
from thawline.sources.tables import Inputs, create_local_dataframe

MODEL_TOPICS = 50
PRIOR_TOPICS = 20
TERM_COMPONENTS = 20
MONTH_COMPONENTS = 3


def normalize_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scale each topic column of the doc vectors to unit L2 norm."""
    return factors.explode_topics(
        factors.normalize_columns(Inputs(spark, input_dir)["doc_vectors"])
    )


def prepare_prior(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a prior by mean-centring, truncating and L2-normalizing the doc vectors."""
    return factors.explode_topics(
        factors.prepare_prior(Inputs(spark, input_dir)["doc_vectors"], PRIOR_TOPICS)
    )


def column_scatter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the topic-by-topic scatter matrix of the doc vectors."""
    scatter = factors.column_scatter(Inputs(spark, input_dir)["doc_vectors"])
    return scatter.withColumns(
        {name: round_double(col(name), 12) for name in ("mean_i", "mean_j", "scatter")}
    )


@frees_unread_tables
def term_scatter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the scatter matrix of TF-IDF scores for term pairs that co-occur in a doc."""
    tf_idf = terms.tf_idf(Inputs(spark, input_dir)["term_counts"])
    scatter = decomposition.sparse_scatter(
        as_matrix(tf_idf.scores, "doc_id", "term_id", "score"), tf_idf.n_docs
    )
    return scatter.withColumnsRenamed(
        {"col_i": "term_i", "col_j": "term_j", "n_shared": "n_docs"}
    )


@frees_unread_tables
def row_gram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the month-by-month Gram matrix of the mean-centred edit counts per doc."""
    return decomposition.row_gram(
        _build_monthly_edit_matrix(Inputs(spark, input_dir))
    ).toDF("month_i", "month_j", "gram")


@frees_unread_tables
def lift_eigenvectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each doc's loadings on the principal components of the monthly edit matrix."""
    loadings = decomposition.lift_eigenvectors(
        _build_monthly_edit_matrix(Inputs(spark, input_dir)), MONTH_COMPONENTS
    )
    return loadings.withColumnRenamed("col_id", "doc_id")


@frees_unread_tables
def top_eigenvectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each term's loadings on the principal components of the TF-IDF matrix."""
    tf_idf = terms.tf_idf(Inputs(spark, input_dir)["term_counts"])
    scores = materialize(as_matrix(tf_idf.scores, "doc_id", "term_id", "score"))
    pca = decomposition.principal_components(scores, tf_idf.n_docs, TERM_COMPONENTS)
    return explode_components(
        pca.vectors.toDF("term_id", "vec"),
        pca.values,
        weight="loading",
        value="eigenvalue",
    )


def content_svd(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each doc's content-only topic weights from an SVD of the TF-IDF matrix."""
    tf_idf_dir = new_scratch_path(spark, "tf-idf")
    matrices.build_tf_idf(Inputs(spark, input_dir)["term_counts"], tf_idf_dir)
    prior = topics.learn_content_prior(
        spark, tf_idf_dir, new_scratch_path(spark, "prior")
    )
    return explode_components(
        prior.embeddings,
        prior.spectrum.values,
        weight="weight",
        value="singular_value",
        first=1,
    )


def edit_svd(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each doc's topic weights from an SVD of the panel users' edit matrix."""
    inputs = Inputs(spark, input_dir)
    svd = topics.decompose_matrix(
        as_matrix(build_raw_cells(inputs), *USER_DOC_KEYS, "edits"),
        new_scratch_path(spark, "svd"),
        rows=inputs.id_list("panel_users", "user_id").toDF("row_id"),
        binarize=True,
        weight=True,
    ).spectrum
    doc_weights = explode_components(
        svd.vectors.toDF("doc_id", "vec"),
        svd.values,
        weight="weight",
        value="singular_value",
    )
    return doc_weights.filter(col("component") < np.count_nonzero(svd.values))


def init_user_factors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Randomly initialize the joint model's factors for each registered user."""
    registered_edits = drop_anonymous(Inputs(spark, input_dir)["revisions"])
    return factors.explode_topics(
        objective.init_user_factors(registered_edits, MODEL_TOPICS)
    )


@frees_unread_tables
def sample_training_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample the joint model's first training batch."""
    batch = batches.sample_training_cells(
        materialize(build_raw_cells(Inputs(spark, input_dir)))
    )
    return batch.select(
        "slot", "source", *USER_DOC_KEYS, "edits", "preference", "confidence"
    )


@frees_unread_tables
def training_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the joint model's cumulative coverage of cells, users and docs over its training steps."""
    return coverage.training_coverage(
        materialize(build_embedded_cells(Inputs(spark, input_dir)))
    )


def fit_joint_topics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the joint model with the doc vectors as its prior and return the user and doc factors."""
    inputs = Inputs(spark, input_dir)
    model = topics.fit_joint_topics(
        build_raw_cells(inputs), inputs["doc_vectors"], new_scratch_path(spark, "fit")
    )
    return union_users_and_docs(model.users, model.docs)


def fit_joint_topics_validated(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the joint model and return its validation error on masked cells and its topic cohesion."""
    inputs = Inputs(spark, input_dir)
    validation = topics.fit_joint_topics_validated(
        build_raw_cells(inputs), inputs["doc_vectors"], new_scratch_path(spark, "fit")
    )
    return create_local_dataframe(spark, [validation], topics.VALIDATION_SCHEMA)


def tune_joint_topics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the joint model's error and cohesion across regularization weights and identify the best setting."""
    inputs = Inputs(spark, input_dir)
    return topics.tune_joint_topics(
        build_raw_cells(inputs),
        inputs["doc_vectors"],
        new_scratch_path(spark, "tuning"),
    )


@frees_unread_tables
def fit_implicit_factors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the implicit ALS collaborative filtering baseline and return the user and doc factors."""
    model = als.fit_implicit_als(build_raw_cells(Inputs(spark, input_dir)))
    return union_users_and_docs(model.users, model.docs)


def _build_monthly_edit_matrix(inputs: Inputs) -> DataFrame:
    counts = inputs["revisions"].groupBy(edit_month(), "doc_id").count()
    return as_matrix(
        counts.withColumn("month", month_label("month")), "month", "doc_id", "count"
    )
