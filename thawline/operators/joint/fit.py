"""Fit the joint model with mini-batch gradient descent, for one or more objectives on the same batches.

Each job runs its steps on all the nodes it samples. Inactive users and docs, which no job samples, stay
in their tables and are updated once, at the end.

A small state is fully rewritten by every job. A large state is updated incrementally: each node is forwarded
to the next job that samples it, so the cost of a job scales with its samples rather than the model size.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, zeroifnull

from thawline.functions.arrow import unpack_vectors, pack_vectors, to_vectors
from thawline.functions.vectors import multiply_by_matrix
from thawline.operators.activity import DOC, USER, filter_by_kind, union_users_and_docs
from thawline.operators.factors import FactorModel
from thawline.operators.joins import join_by_key
from thawline.operators.joint.agenda import MAX_WAIT, job_steps, make_relays
from thawline.operators.joint.settings import Objective
from thawline.operators.joint.step import SUBTOTAL, Descent, with_agendas
from thawline.operators.joint.training import (
    TrainingContext,
    count_tasks,
    get_inactive_rows,
)
from thawline.operators.sampling import USER_DOC_KEYS
from thawline.session import run_concurrently, with_settings
from thawline.sources.scratch import (
    LoopQueue,
    LoopTable,
    materialize,
    rebind_to_session,
)
from thawline.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

_STORED_VALUES_PER_TASK = 10_000_000

# All steps have identical stages of known size, so they need no adaptive execution or row size checks and can reuse
# generated code. Shuffle files are not needed once the state is written, and its numeric data does not compress.
_CHAIN_SETTINGS = {
    "parquet.enable.dictionary": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.analyzer.failAmbiguousSelfJoin": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.exchange.reuse": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.sql.parquet.compression.codec": "uncompressed",
    "spark.sql.ui.explainMode": "simple",
}


class Loss(NamedTuple):
    """The loss after `step` steps. The data term covers the user-doc grid selected by `in_loss_sample`."""

    step: int
    user_term: float
    prior_term: float
    data_term: float
    total: float


class FitResult(NamedTuple):
    """The fitted factors, the reported losses, and the number of updates clipped to prevent overshooting."""

    model: FactorModel
    losses: list[Loss]
    shortened_moves: int


def fit_model(
    training: TrainingContext, objective: Objective = Objective()
) -> FitResult:
    """Run all training steps. Raise `FloatingPointError` if the loss diverges."""
    return fit_models(training, [objective])[0]


def fit_models(
    training: TrainingContext, objectives: Sequence[Objective]
) -> list[FitResult]:
    """Return the `fit_model` result for each objective. Joins, shuffles and tasks are shared, so extra objectives are cheap."""
    spark = training.agendas.sparkSession
    schedule = training.schedule
    cores = spark.sparkContext.defaultParallelism
    n_tasks = count_tasks(
        training.n_nodes,
        training.dims,
        schedule,
        n_objectives=len(objectives),
        cores=cores,
    )
    run_jobs, max_wait = (
        (_train_with_incremental_updates, MAX_WAIT)
        if training.relayed
        else (_train_with_full_rewrites, 1)
    )
    descent = Descent(
        tuple(objectives),
        schedule,
        training.dims,
        training.first_doc,
        n_tasks,
        max_wait,
    )
    n_partitions = max(
        n_tasks,
        training.n_nodes * training.dims * len(objectives) // _STORED_VALUES_PER_TASK,
    )
    training_session = with_settings(
        spark, _CHAIN_SETTINGS | {"spark.sql.shuffle.partitions": str(n_partitions)}
    )
    nodes = materialize(_init_nodes(training))
    loss_history = []

    def report_losses(steps_done: int, state: DataFrame) -> None:
        if steps_done and schedule.reports_after(steps_done):
            loss_history.append(_compute_losses(steps_done, state, training, descent))

    state = run_jobs(
        rebind_to_session(nodes, training_session), training, descent, report_losses
    )
    report_losses(schedule.steps, state)

    fitted = materialize(
        _unpack_state(state, descent).join(nodes.select("node", "kind", "id"), "node")
    )
    builders = (
        partial(_build_fit_result, fitted, i, [*losses], training)
        for i, losses in enumerate(zip(*loss_history))
    )
    return run_concurrently(spark, *builders)


def _train_with_full_rewrites(
    nodes: DataFrame, training: TrainingContext, descent: Descent, report: Callable
) -> DataFrame:
    """Return the final state, rewriting it in full in each job. `report` runs concurrently on the previous state."""
    state_table = LoopTable(
        with_agendas(descent.first_state(nodes), training.agendas, 0)
    )
    state = rebind_to_session(
        state_table.frame.drop("agenda"), training.agendas.sparkSession
    )
    advance = cache(partial(descent.advance, state_table.frame))
    for job, steps in enumerate(job_steps(training.schedule)):
        state_table.replace(
            with_agendas(advance(len(steps)), training.agendas, job + 1),
            partial(report, steps.start, state),
        )
    return state


def _train_with_incremental_updates(
    nodes: DataFrame, training: TrainingContext, descent: Descent, report: Callable
) -> DataFrame:
    """Like `_train_with_full_rewrites`, but each job reads and writes only the nodes it samples or reports on."""
    spark = training.agendas.sparkSession
    jobs = job_steps(training.schedule, relayed=True)
    relays = materialize(
        make_relays(training.agendas, nodes, training.schedule), partition_by="previous"
    )
    queue = LoopQueue(descent.relay(descent.first_state(nodes), relays, -1), by="job")
    for job, steps in enumerate(jobs):
        rows = queue.due(job)
        updated = descent.relay(descent.advance(rows, len(steps)), relays, job)
        state = rebind_to_session(rows.drop("agenda"), spark)
        run_concurrently(
            nodes.sparkSession,
            partial(queue.add, updated),
            partial(report, steps.start, state),
        )
        queue.finish(job)
    return rebind_to_session(queue.due(len(jobs)).drop("agenda"), spark)


def _init_nodes(training: TrainingContext) -> DataFrame:
    """Return every `node` with its `kind`, `id` (null for a surrogate doc), `watched` flag and initial `vec`."""
    rows = [
        (DOC, None, training.first_doc + i, False, vec)
        for i, vec in enumerate(training.stand_ins.tolist())
    ]
    schema = "kind string, id long, node long, watched boolean, vec array<double>"
    surrogates = create_local_dataframe(training.agendas.sparkSession, rows, schema)
    nodes = (
        union_users_and_docs(training.start.users, training.start.docs)
        .filter(isnotnull("node"))
        .unionByName(surrogates)
    )
    return nodes.hint("rebalance")


def _compute_losses(
    steps_done: int, state: DataFrame, training: TrainingContext, descent: Descent
) -> list[Loss]:
    """Compute each objective's loss as in `training_loss`: squared predictions on the grid, corrected for edited cells."""
    dims = descent.dims
    shape = (len(descent.objectives), 1 + 2 * descent.dims**2)
    drift = descent.drift(state)

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        nodes = batch.filter(batch["node"].is_valid())
        cells = batch.filter(batch["node"].is_null())
        loss_nodes = nodes.filter(descent.traits(nodes["traits"])["watched"] != 0)
        vectors = descent.current_vectors(loss_nodes, drift).astype(np.float64)
        is_doc = loss_nodes["node"].to_numpy() >= descent.first_doc
        grid = (vectors[mask].swapaxes(0, 1) for mask in (~is_doc, is_doc))
        with np.errstate(all="ignore"):
            edits = cells["edits"].to_numpy()
            predictions = np.vecdot(
                descent.vectors(cells["user_vec"]),
                descent.current_vectors(cells, drift),
            )
            excess = (
                descent.confidences(edits) * ((edits > 0)[:, None] - predictions) ** 2
                - predictions**2
            )
            grams = [(factors.mT @ factors).reshape(shape[0], -1) for factors in grid]
            return np.column_stack([excess.sum(axis=0, dtype=np.float64), *grams])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "sums": pack_vectors(
                    sum(map(aggregate_batch, batches), np.zeros(shape))[None]
                )
            }
        )

    edited = join_by_key(
        training.watched_cells,
        state.selectExpr("node AS user_id", "vec AS user_vec"),
        "user_id",
    )
    docs = state.selectExpr("node AS doc_id", "vec", "behind").join(
        training.watched_cells, "doc_id", "semi"
    )
    edited = join_by_key(edited, docs, "doc_id")
    rows = state.filter(f"node != {SUBTOTAL}").unionByName(
        edited.drop(*USER_DOC_KEYS), allowMissingColumns=True
    )
    partial_sums = (
        rows.coalesce(descent.n_tasks)
        .mapInArrow(aggregate_partition, "sums binary")
        .toArrow()["sums"]
    )
    sums = np.hstack(
        [
            descent.squares(state),
            unpack_vectors(partial_sums.combine_chunks(), np.float64, shape).sum(
                axis=0
            ),
        ]
    )

    losses = []
    for objective, (user_squares_delta, prior_squares, excess, *grams) in zip(
        descent.objectives, sums.tolist()
    ):
        terms = (
            objective.user_weight * (training.first_user_squares + user_squares_delta),
            objective.prior_weight * prior_squares,
            excess
            + sum(
                user_entry * doc_entry
                for user_entry, doc_entry in zip(grams, grams[dims**2 :])
            ),
        )
        losses.append(Loss(steps_done, *terms, sum(terms)))
        log.info("joint model: %s", losses[-1])
        if not math.isfinite(losses[-1].total):
            raise FloatingPointError(
                f"{objective} diverged by step {steps_done}; lower the rate or the overlap weight"
            )
    return losses


def _unpack_state(state: DataFrame, descent: Descent) -> DataFrame:
    """Return each `node` with its concatenated `vectors` and its clipped update count per objective (`shortened`)."""
    drift = descent.drift(state)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_vectors(
                descent.current_vectors(batch, drift).reshape(len(batch), -1)
            )
            clip_counts = to_vectors(
                descent.traits(batch["traits"])["shortened"], np.int64
            )
            yield pa.record_batch(
                {"node": batch["node"], "vectors": vectors, "shortened": clip_counts}
            )

    rows = state.filter(col("node") != SUBTOTAL)
    return rows.mapInArrow(
        unpack, "node long, vectors array<double>, shortened array<long>"
    )


def _build_fit_result(
    fitted: DataFrame, number: int, losses: list[Loss], training: TrainingContext
) -> FitResult:
    """Merge one objective's nodes with the inactive users and docs, applying the surrogates' transform to those docs."""
    nodes = fitted.withColumn(
        "vec", F.slice("vectors", number * training.dims + 1, training.dims)
    )
    fitted_surrogates = [
        row.vec
        for row in nodes.filter(isnull("id"))
        .orderBy("node")
        .select("vec")
        .take(training.dims)
    ]
    transform = np.linalg.pinv(training.stand_ins) @ np.reshape(
        fitted_surrogates, training.stand_ins.shape
    )
    users, docs = (
        filter_by_kind(nodes.select("kind", "id", "vec").dropna(), kind)
        for kind in (USER, DOC)
    )
    inactive_docs = get_inactive_rows(training.start.docs).withColumn(
        "vec", multiply_by_matrix("vec", transform)
    )
    model = FactorModel(
        get_inactive_rows(training.start.users).union(users), inactive_docs.union(docs)
    )
    return FitResult(
        model, losses, nodes.agg(zeroifnull(F.sum(col("shortened")[number]))).first()[0]
    )
