"""One-time training setup: the prior, the initial factors, and the batches for all steps.

Sampling the batches up front identifies the users and docs that can appear in them. Only those, and the
ones in the loss sample, become nodes, so the stored state scales with the batches rather than the model.

Inactive docs are still subject to the overlap penalty and contribute to Q'Q. That penalty applies the same
linear map to all docs, so a few surrogate docs with the same Gram matrix represent them exactly, and each
inactive doc remains the same linear combination of the surrogates throughout training.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, zeroifnull

from thawline.functions.vectors import squared_norm
from thawline.operators.activity import DOC, USER
from thawline.operators.factors import FactorModel, get_vector_size, gram, prepare_prior
from thawline.operators.joins import semi_join_ids
from thawline.operators.joint.agenda import (
    MAX_NODES,
    job_steps,
    make_agendas,
    needs_relays,
)
from thawline.operators.joint.batches import sample_batches
from thawline.operators.joint.objective import (
    LOSS_DOC_SHARE,
    LOSS_USER_SHARE,
    init_user_factors,
    in_loss_sample,
)
from thawline.operators.joint.settings import Schedule
from thawline.operators.matrix import encode_ids
from thawline.operators.ordering import dense_index
from thawline.session import run_concurrently
from thawline.sources.scratch import materialize

_MIN_TASKS = 2
_VECTORS_PER_TASK = 10_000
_MAX_VALUES_PER_TASK = 16_000_000

# Eigenvalues of the inactive docs' Gram matrix below this fraction of the largest are treated as rounding noise.
_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TrainingContext:
    """Training inputs that do not depend on the objective, so several objectives can share them.

    `start` holds the initial vectors with a `watched` flag (in the loss sample) and a `node` id (null if
    inactive); docs start at the prior. Node ids cover users first, then the surrogate docs (`stand_ins`) from
    `first_doc`, then the docs. `agendas` holds the samples by node, and `watched_cells` uses node ids in
    place of user and doc ids. If `relayed`, each job reads and writes only the nodes it needs.
    """

    schedule: Schedule
    dims: int
    n_nodes: int
    start: FactorModel
    first_doc: int
    stand_ins: np.ndarray
    agendas: DataFrame
    watched_cells: DataFrame
    first_user_squares: float
    relayed: bool


def prepare_training(
    cells: DataFrame,
    embeddings: DataFrame,
    schedule: Schedule = Schedule(),
    *,
    dims: int | None = None,
    users: DataFrame | None = None,
) -> TrainingContext:
    """Build a training context, using the first `dims` topics of the doc `embeddings` as the prior.

    Cells of docs without an embedding are dropped. `users` must include every user in `cells`, and may
    include others.
    """
    spark = cells.sparkSession
    prior, edited = run_concurrently(
        spark,
        lambda: materialize(prepare_prior(embeddings.select("doc_id", "vec"), dims)),
        lambda: materialize(
            semi_join_ids(
                cells.select("user_id", "doc_id", "edits"), embeddings, "doc_id"
            )
        ),
    )
    user_ids = materialize(
        (edited if users is None else users).select("user_id").distinct()
    )
    n_topics = get_vector_size(prior)

    def flag_loss_sample(factors: DataFrame, kind: str, share: float) -> DataFrame:
        return factors.withColumn(
            "watched", in_loss_sample(factors, kind, share, schedule.seed)
        )

    batches, initial_users, initial_docs = run_concurrently(
        spark,
        lambda: sample_batches(edited, user_ids, prior, schedule),
        lambda: flag_loss_sample(
            materialize(init_user_factors(user_ids, n_topics, schedule.seed)),
            USER,
            LOSS_USER_SHARE,
        ),
        lambda: flag_loss_sample(prior, DOC, LOSS_DOC_SHARE),
    )

    def assign_node_ids(factors: DataFrame, key: str) -> tuple[DataFrame, int]:
        candidate_ids = batches.candidates.select(key).union(
            batches.pairs.select(key).distinct()
        )
        node_index = dense_index(
            factors.filter("watched").select(key).union(candidate_ids), key, "node"
        )
        return node_index, node_index.count()

    (user_nodes, n_users), (doc_nodes, n_docs) = run_concurrently(
        spark,
        lambda: assign_node_ids(initial_users, "user_id"),
        lambda: assign_node_ids(initial_docs, "doc_id"),
    )
    doc_nodes, n_nodes = (
        doc_nodes.withColumn("node", col("node") + n_users + n_topics),
        n_users + n_topics + n_docs,
    )
    if n_nodes > MAX_NODES:
        raise ValueError(
            f"{n_nodes} users and docs were drawn, but a descent can move only {MAX_NODES}"
        )

    def map_to_node_ids(df: DataFrame) -> DataFrame:
        encoded = encode_ids(
            df, user_nodes.toDF("user_id", USER), doc_nodes.toDF("doc_id", DOC)
        )
        return encoded.withColumns({"user_id": col(USER), "doc_id": col(DOC)}).drop(
            USER, DOC
        )

    batches = replace(
        batches,
        candidates=map_to_node_ids(batches.candidates),
        pairs=map_to_node_ids(batches.pairs),
    )
    incremental = needs_relays(n_nodes, schedule)
    agendas, *indexed_factors = run_concurrently(
        spark,
        lambda: materialize(
            make_agendas([batches.edited(), batches.pairs], schedule, incremental),
            partition_by="job",
        ),
        lambda: materialize(initial_users.join(user_nodes, "user_id", "left")),
        lambda: materialize(initial_docs.join(doc_nodes, "doc_id", "left")),
    )
    model = FactorModel(*indexed_factors)
    loss_doc_cells = semi_join_ids(edited, model.docs.filter("watched"), "doc_id")
    loss_cells, user_squares, surrogates = run_concurrently(
        spark,
        lambda: materialize(
            map_to_node_ids(
                semi_join_ids(loss_doc_cells, model.users.filter("watched"), "user_id")
            )
        ),
        lambda: model.users.agg(zeroifnull(F.sum(squared_norm("vec")))).first()[0],
        lambda: _factorize_gram(gram(get_inactive_rows(model.docs), n_topics)),
    )
    return TrainingContext(
        schedule,
        n_topics,
        n_nodes,
        model,
        n_users,
        surrogates,
        agendas,
        loss_cells,
        user_squares,
        incremental,
    )


def get_inactive_rows(initial_factors: DataFrame) -> DataFrame:
    """Return the id and initial vector of each user or doc that has no node id."""
    return initial_factors.filter(isnull("node")).drop("watched", "node")


def count_tasks(
    n_nodes: int,
    dims: int,
    schedule: Schedule,
    *,
    n_objectives: int = 1,
    cores: int | None = None,
) -> int:
    """Choose a task count for the vectors a step shuffles: one per node sampled by its job, and two per sample.

    Every task receives every task's partial sum of Q'Q, so tasks get larger once those sums would exceed the vector data.
    That cost and the shuffle files grow quadratically with the task count, so it exceeds `cores` only when memory requires it.
    """
    vectors_per_step = 2 * schedule.batch_size
    n_vectors = (
        min(n_nodes, vectors_per_step * len(job_steps(schedule)[0])) + vectors_per_step
    )
    n_tasks = min(
        n_vectors // _VECTORS_PER_TASK, math.isqrt(n_vectors // (2 * dims + 1))
    )
    if cores is not None:
        n_tasks = min(
            n_tasks,
            cores
            * math.ceil(
                n_vectors * dims * n_objectives / (cores * _MAX_VALUES_PER_TASK)
            ),
        )
    return max(_MIN_TASKS, n_tasks)


def _factorize_gram(doc_gram: np.ndarray) -> np.ndarray:
    """Return a matrix S with orthogonal rows such that S'S equals `doc_gram`."""
    eigenvalues, eigenvectors = np.linalg.eigh(doc_gram)
    is_significant = eigenvalues > _NOISE_TOLERANCE * eigenvalues.max(initial=0.0)
    return (eigenvectors * np.sqrt(np.where(is_significant, eigenvalues, 0))).T
