"""Queries that build, split, weight and store the user-document and document-term matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thawline import defaults
from thawline.functions.text import tokens
from thawline.operators import matrix, sampling, terms
from thawline.operators.activity import DOC, USER, activity, filter_by_kind
from thawline.operators.ordering import dense_index
from thawline.operators.sampling import USER_DOC_KEYS
from thawline.plans import matrices
from thawline.queries.cleaning import keep_lists
from thawline.queries.common import build_raw_cells, edit_matrix, build_doc_term_matrix
from thawline.sources.scratch import frees_unread_tables, materialize, new_scratch_path
from thawline.sources.tables import Inputs


def user_doc_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the k-core edit matrix for users and documents on the keep lists, labelling each row with its split."""
    keep_lists_df = keep_lists(spark, input_dir)
    stored_matrix = matrices.build_edit_matrix(
        Inputs(spark, input_dir)["revisions"],
        new_scratch_path(spark, "matrix"),
        keep_users=filter_by_kind(keep_lists_df, USER),
        keep_docs=filter_by_kind(keep_lists_df, DOC),
    )
    return stored_matrix.cells()


def user_doc_matrix_one_pass(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the edit matrix from cleaned revisions, applying the discard lists and each activity threshold once."""
    inputs = Inputs(spark, input_dir)
    stored_matrix = matrices.build_edit_matrix_one_pass(
        inputs["revisions"],
        new_scratch_path(spark, "matrix"),
        articles=inputs["articles"],
        bot_names=inputs["bot_names"],
        discard_docs=inputs.id_list("discard_docs", "doc_id"),
        discard_users=inputs.id_list("discard_users", "user_id"),
    )
    return stored_matrix.train


def split_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each user's train/test assignment, document count and edit count."""
    users = sampling.split_users(
        materialize(activity(build_raw_cells(Inputs(spark, input_dir)), "user_id"))
    )
    return users.select("user_id", "split", col("partners").alias("n_docs"), "edits")


def holdout_positives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the test users' matrix cells with a `held_out` flag."""
    matrix_dir = new_scratch_path(spark, "matrix")
    stored_matrix = matrices.store_split(
        build_raw_cells(Inputs(spark, input_dir)), matrix_dir
    )
    return sampling.mark_holdout(
        stored_matrix.test,
        matrices.make_holdout(spark, matrix_dir, new_scratch_path(spark, "holdout")),
    )


def holdout_with_negatives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each evaluated user's held-out documents and an equal number of unedited ones as negative samples."""
    matrix_dir = new_scratch_path(spark, "matrix")
    matrices.store_split(build_raw_cells(Inputs(spark, input_dir)), matrix_dir)
    return matrices.make_holdout(
        spark, matrix_dir, new_scratch_path(spark, "holdout"), negatives=True
    )


@frees_unread_tables
def validation_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all matrix cells, flagging those masked for validation."""
    return sampling.validation_split(build_raw_cells(Inputs(spark, input_dir)))


def encode_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode the edit matrix with dense indices aligned with the document vectors."""
    inputs = Inputs(spark, input_dir)
    return matrices.encode_matrix(
        build_raw_cells(inputs),
        inputs["doc_vectors"],
        new_scratch_path(spark, "encoded"),
    )


def matrix_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the document-user matrix as sparse rows and read it back."""
    output_dir = new_scratch_path(spark, "sparse-rows")
    matrices.save_sparse_rows(
        matrix.transpose(edit_matrix(Inputs(spark, input_dir))), output_dir
    )
    return matrices.load_sparse_rows(spark, output_dir).toDF(
        "doc_id", "n_cols", "indices", "counts"
    )


def inverse_frequency_weight(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add an inverse-frequency `weight` to each cell to downweight heavily edited documents."""
    cells = materialize(edit_matrix(Inputs(spark, input_dir))).withColumn(
        "edits", col("value")
    )
    weighted_cells = matrix.inverse_frequency_weight(cells)
    return weighted_cells.select("row_id", "col_id", "edits", "value").toDF(
        *USER_DOC_KEYS, "edits", "weight"
    )


def matrix_multiply(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each user's term profile by multiplying the edit matrix by the document-term matrix."""
    inputs = Inputs(spark, input_dir)
    profiles = matrix.matrix_multiply(
        edit_matrix(inputs), build_doc_term_matrix(inputs["term_counts"])
    )
    return profiles.toDF("user_id", "term_id", "weight")


def rows_to_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode the document vectors into one row per non-zero entry."""
    rows = Inputs(spark, input_dir)["doc_vectors"].toDF("row_id", "vec")
    return matrix.rows_to_cells(rows).toDF("doc_id", "topic", "weight")


def vocabulary_band(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each term's document frequency, occurrence count and frequency band (`rare`, `common` or `kept`)."""
    inputs = Inputs(spark, input_dir)
    term_bands = terms.with_words(
        terms.assign_frequency_bands(inputs["term_counts"]), inputs["vocabulary"]
    )
    return term_bands.select("term_id", "term", "df", "occurrences", "band")


def count_vectorize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenize each document and count its terms, indexed against a sorted vocabulary."""
    documents = Inputs(spark, input_dir).spread("documents")
    return terms.count_vectorize(
        documents.select("doc_id", tokens("text").alias("tokens"))
    )


def tf_idf_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute TF-IDF scores for documents that meet the edit matrix's minimum edit count."""
    inputs = Inputs(spark, input_dir)
    eligible_docs = (
        inputs["revisions"]
        .groupBy("doc_id")
        .count()
        .filter(col("count") >= defaults.MIN_DOC_EDITS)
    )
    doc_index = dense_index(eligible_docs, "doc_id", "doc_idx")
    return matrices.build_tf_idf(
        inputs["term_counts"], new_scratch_path(spark, "tf-idf"), doc_index=doc_index
    ).by_id()


def tf_idf_from_concepts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute document TF-IDF scores from term counts keyed by concept."""
    inputs = Inputs(spark, input_dir)
    output_dir = new_scratch_path(spark, "tf-idf")
    return matrices.build_tf_idf(
        inputs["concept_terms"], output_dir, concept_docs=inputs["concept_docs"]
    ).by_id()
