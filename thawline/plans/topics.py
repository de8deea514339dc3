"""Learn document topics from content, from editing behaviour, or jointly from both."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from thawline import defaults
from thawline.operators import decomposition, matrix
from thawline.operators.factors import (
    FactorModel,
    get_vector_size,
    fill_missing_vectors,
)
from thawline.operators.joins import semi_join_ids
from thawline.operators.joint.fit import FitResult, fit_model, fit_models
from thawline.operators.joint.objective import validation_error
from thawline.operators.joint.settings import Objective, Schedule
from thawline.operators.joint.training import TrainingContext, prepare_training
from thawline.operators.questions import topic_poles
from thawline.operators.sampling import validation_split
from thawline.operators.similarity import topic_cohesion
from thawline.operators.subspace import Spectrum
from thawline.plans.matrices import TermMatrix
from thawline.session import run_concurrently
from thawline.sources.artifacts import ArtifactStore
from thawline.sources.scratch import with_shuffle_cleanup, materialize, temporary_tables
from thawline.sources.tables import SCHEMAS, create_local_dataframe

VALIDATION_SCHEMA = (
    "n_users long, n_cells long, prediction_error double, cohesion double"
)

# The default weights, plus one variation for each of the three most influential weights.
CANDIDATE_OBJECTIVES = (
    Objective(),
    Objective(user_weight=0.1),
    Objective(prior_weight=1.0),
    Objective(overlap_weight=5e-3),
)


@dataclass(frozen=True)
class Decomposition:
    """A stored decomposition: its `spectrum`, and row `embeddings` without the first component."""

    spectrum: Spectrum
    embeddings: DataFrame


class ValidationResult(NamedTuple):
    """Validation metrics: prediction error on masked cells and total topic cohesion in the prior's space."""

    n_users: int
    n_cells: int
    prediction_error: float | None
    cohesion: float | None


def read_doc_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the document factors written by `learn_content_prior` or a training job."""
    return ArtifactStore(spark, folder).read("doc_factors", SCHEMAS["doc_vectors"])


@temporary_tables()
def learn_content_prior(
    spark: SparkSession,
    tf_idf_dir: str,
    output_dir: str,
    *,
    rank: int = defaults.SVD_RANK,
) -> Decomposition:
    """Decompose a stored TF-IDF matrix. Writes `rank` singular vectors by term and `rank` - 1 topics by document."""
    decomposition.validate_rank(rank)
    tf_idf = TermMatrix.read(spark, tf_idf_dir)
    output = ArtifactStore(spark, output_dir)
    scores = matrix.as_matrix(
        with_shuffle_cleanup(tf_idf.scores), "doc_idx", "term_idx", "score"
    )
    spectrum = decomposition.truncated_svd(scores, rank)
    embeddings = decomposition.project_rows(
        scores, spectrum, rows=tf_idf.doc_index.select(col("doc_idx").alias("row_id"))
    )
    term_vectors = matrix.decode_ids(
        spectrum.vectors.toDF("term_idx", "vec"), tf_idf.term_index
    ).select("term_id", "vec")
    doc_factors = matrix.decode_ids(
        embeddings.toDF("doc_idx", "vec"), tf_idf.doc_index
    ).select("doc_id", "vec")
    tables = output.write_all(singular_vectors=term_vectors, doc_factors=doc_factors)
    output.write_record(
        "singular_values", {"rank": rank, "values": spectrum.values.tolist()}
    )
    return Decomposition(
        Spectrum(spectrum.values, tables["singular_vectors"]), tables["doc_factors"]
    )


def import_embeddings(
    embeddings: DataFrame, docs: DataFrame, output_dir: str
) -> DataFrame:
    """Store external embeddings as an alternative to `learn_content_prior`, filling missing vectors with zeros."""
    factors = fill_missing_vectors(
        docs, embeddings, "doc_id", get_vector_size(embeddings)
    )
    return ArtifactStore(docs.sparkSession, output_dir).write("doc_factors", factors)


@temporary_tables()
def decompose_matrix(
    cells: DataFrame,
    output_dir: str,
    *,
    rank: int = defaults.SVD_RANK,
    rows: DataFrame | None = None,
    transpose: bool = False,
    binarize: bool = False,
    weight: bool = False,
) -> Decomposition:
    """Compute and write the truncated SVD of any (`row_id`, `col_id`, `value`) matrix.

    Preprocessing options apply in this order: filter to the listed `rows`, `transpose`, `binarize`,
    and `weight` the columns by inverse frequency.
    """
    decomposition.validate_rank(rank)
    output = ArtifactStore(cells.sparkSession, output_dir)
    cells = with_shuffle_cleanup(cells)
    if rows is not None:
        cells = semi_join_ids(cells, rows, "row_id")
    if transpose:
        cells = matrix.transpose(cells)
    if binarize:
        cells = matrix.binarize(cells)
    cells = materialize(cells)
    if weight:
        cells = materialize(matrix.inverse_frequency_weight(cells))
    spectrum = decomposition.truncated_svd(cells, rank)
    embeddings = decomposition.project_rows(cells, spectrum)
    tables = output.write_all(
        singular_vectors=spectrum.vectors, row_embeddings=embeddings
    )
    output.write_record(
        "singular_values", {"rank": rank, "values": spectrum.values.tolist()}
    )
    return Decomposition(
        Spectrum(spectrum.values, tables["singular_vectors"]), tables["row_embeddings"]
    )


@temporary_tables()
def learn_edit_topics(
    cells: DataFrame, docs: DataFrame, output_dir: str, *, rank: int = defaults.SVD_RANK
) -> DataFrame:
    """Write and return `rank` - 1 topics for `docs` from the edit matrix alone; unedited documents get zero vectors."""
    edit_matrix = matrix.as_matrix(cells, "user_id", "doc_id", "edits")
    vectors = decompose_matrix(
        edit_matrix, output_dir, rank=rank, binarize=True, weight=True
    ).spectrum.vectors
    topics = vectors.select(
        col("col_id").alias("doc_id"), F.slice("vec", 2, rank - 1).alias("vec")
    )
    factors = fill_missing_vectors(docs, topics, "doc_id", rank - 1)
    return ArtifactStore(cells.sparkSession, output_dir).write("doc_factors", factors)


@temporary_tables()
def fit_joint_topics(
    cells: DataFrame,
    embeddings: DataFrame,
    output_dir: str,
    *,
    dims: int | None = None,
    objective: Objective = Objective(),
    schedule: Schedule = Schedule(),
    users: DataFrame | None = None,
) -> FactorModel:
    """Fit the joint model, using the first `dims` topics of any document `embeddings` as its prior.

    If `users` is given, only their cells are used. Writes both factor tables, the parameters and the losses.
    """
    _check_dims(dims)
    output = ArtifactStore(cells.sparkSession, output_dir)
    training = prepare_training(
        _filter_by_users(cells, users), embeddings, schedule, dims=dims
    )
    return _save_model(fit_model(training, objective), training, objective, output)


@temporary_tables()
def fit_joint_topics_validated(
    cells: DataFrame,
    embeddings: DataFrame,
    output_dir: str,
    *,
    dims: int | None = None,
    objective: Objective = Objective(),
    schedule: Schedule = Schedule(),
    users: DataFrame | None = None,
) -> ValidationResult:
    """Fit as in `fit_joint_topics` with validation cells masked as zeros, and also write the validation metrics."""
    _check_dims(dims)
    output = ArtifactStore(cells.sparkSession, output_dir)
    training, masked = _split_train_validation(
        _filter_by_users(cells, users), embeddings, schedule, dims
    )
    return _save_and_validate(
        fit_model(training, objective), training, masked, objective, output
    )


@temporary_tables()
def tune_joint_topics(
    cells: DataFrame,
    embeddings: DataFrame,
    output_dir: str,
    *,
    candidates: Sequence[Objective] = CANDIDATE_OBJECTIVES,
    dims: int | None = None,
    schedule: Schedule = Schedule(),
    error_margin: float = 0.05,
) -> DataFrame:
    """Fit all candidates in one training run, write each model and its metrics to `setting_<n>/`, and flag the best.

    Questions must be interpretable, so the `chosen` candidate has the highest cohesion among those whose
    prediction error is within a relative `error_margin` of the minimum.
    """
    _check_dims(dims)
    if not candidates:
        raise ValueError("tuning needs at least one candidate")
    output = ArtifactStore(cells.sparkSession, output_dir)
    training, masked = _split_train_validation(cells, embeddings, schedule, dims)
    candidate_stores = [
        ArtifactStore(output.spark, output.path(f"setting_{i}"))
        for i in range(len(candidates))
    ]
    validation_tasks = (
        partial(_save_and_validate, fit, training, masked, objective, store)
        for fit, objective, store in zip(
            fit_models(training, candidates), candidates, candidate_stores
        )
    )
    results = run_concurrently(output.spark, *validation_tasks)
    best_index = select_best_candidate(results, error_margin)
    output.write_record(
        "chosen", {"setting": best_index, **asdict(candidates[best_index])}
    )
    rows = [
        (i, *asdict(candidates[i]).values(), *result, i == best_index)
        for i, result in enumerate(results)
    ]
    weights_schema = ", ".join(f"{name} double" for name in asdict(Objective()))
    return create_local_dataframe(
        output.spark,
        rows,
        f"setting int, {weights_schema}, {VALIDATION_SCHEMA}, chosen boolean",
    )


def select_best_candidate(
    results: Sequence[ValidationResult], error_margin: float
) -> int:
    """Return the index of the most cohesive result within a relative `error_margin` of the minimum error."""
    errors = [result.prediction_error or 0.0 for result in results]
    eligible_indices = [
        i for i, error in enumerate(errors) if error <= min(errors) * (1 + error_margin)
    ]
    return max(eligible_indices, key=lambda i: results[i].cohesion or 0.0)


def _check_dims(dims: int | None) -> None:
    if dims is not None and (not isinstance(dims, int) or dims < 1):
        raise ValueError(f"dims must be a whole number of at least 1, not {dims!r}")


def _filter_by_users(cells: DataFrame, users: DataFrame | None) -> DataFrame:
    return cells if users is None else semi_join_ids(cells, users, "user_id")


def _split_train_validation(
    cells: DataFrame, embeddings: DataFrame, schedule: Schedule, dims: int | None
) -> tuple[TrainingContext, DataFrame]:
    """Return the training context and the validation cells held out from it. Fully masked users still get a vector."""
    split = validation_split(semi_join_ids(cells, embeddings, "doc_id"))
    training = prepare_training(
        split.filter(~col("masked")), embeddings, schedule, dims=dims, users=split
    )
    return training, split.filter(col("masked"))


def _save_and_validate(
    fit: FitResult,
    training: TrainingContext,
    masked: DataFrame,
    objective: Objective,
    output: ArtifactStore,
) -> ValidationResult:
    model = _save_model(fit, training, objective, output)
    error_row, cohesion_row = run_concurrently(
        output.spark,
        validation_error(masked, model, objective).first,
        lambda: topic_cohesion(topic_poles(model.docs), training.start.docs)
        .agg(F.sum("cohesion"))
        .first(),
    )
    result = ValidationResult(*error_row, *cohesion_row)
    output.write_record("errors", result._asdict())
    return result


def _save_model(
    fit: FitResult,
    training: TrainingContext,
    objective: Objective,
    output: ArtifactStore,
) -> FactorModel:
    tables = output.write_all(user_factors=fit.model.users, doc_factors=fit.model.docs)
    hyperparameters = {
        "dims": training.dims,
        **asdict(objective),
        **asdict(training.schedule),
    }
    output.write_record(
        "parameters", hyperparameters | {"shortened_moves": fit.shortened_moves}
    )
    output.write_record("losses", {"losses": [loss._asdict() for loss in fit.losses]})
    return FactorModel(tables["user_factors"], tables["doc_factors"])
