"""Check the joint model's gradient step, loss and distributed training against a dense NumPy reference."""

import re
import time
from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from tests import dense
from tests.support import assert_rows_equal, collect_sorted_rows, collect_factor_matrix
from thawline.operators.factors import FactorModel
from thawline.operators.joint import fit, objective
from thawline.operators.joint.batches import sample_batches
from thawline.operators.joint.settings import Objective, Schedule
from thawline.operators.joint.training import (
    count_tasks,
    get_inactive_rows,
    prepare_training,
)
from thawline.plans import topics
from thawline.plans.topics import ValidationResult
from thawline.sources.artifacts import ArtifactStore
from thawline.sources.scratch import materialize

# Use large regularization weights so that an error in any penalty term is detectable.
REGULARIZED_OBJECTIVE = Objective(
    user_weight=0.7, prior_weight=0.5, overlap_weight=0.05, sparsity_weight=0.3
)


def matrix_to_cells(edits):
    return [(*index, count) for index, count in np.ndenumerate(edits) if count]


def to_factor_rows(vectors):
    return list(enumerate(vectors.tolist()))


def test_single_step_matches_hand_computed_values(table):
    docs = table("doc_vectors", [(1, [0.6, 0.8])])
    model = FactorModel(table("user_vectors", [(1, [1.0, 0.0])]), docs)
    weights = Objective(prior_weight=1.0, overlap_weight=0.5)
    updated_model = objective.joint_topic_step(
        table("cells", [(1, 1, 20)]), model, docs, 0.01, weights
    )
    assert_rows_equal(updated_model.users, [(1, [1.018071, 0.050761])], tolerance=1e-6)
    assert_rows_equal(updated_model.docs, [(1, [0.654772, 0.793240])], tolerance=1e-6)


def test_full_batch_step_matches_numerical_gradient(table):
    rng = np.random.default_rng(0)
    edits, (p, q, prior) = rng.integers(0, 3, (4, 4)), rng.normal(size=(3, 4, 3))

    def compute_loss_terms(p, q):
        return (
            REGULARIZED_OBJECTIVE.user_weight * (p**2).sum(),
            REGULARIZED_OBJECTIVE.prior_weight * ((q - prior) ** 2).sum(),
            (dense.confidence(edits) * ((edits > 0) - p @ q.T) ** 2).sum(),
            REGULARIZED_OBJECTIVE.sparsity_weight * np.abs(q).sum()
            + REGULARIZED_OBJECTIVE.overlap_weight
            * ((q.T @ q * (1 - np.eye(3))) ** 2).sum(),
        )

    perturbations = 1e-6 * np.eye(24).reshape(24, 2, 4, 3)
    numerical_gradient = [
        (
            sum(compute_loss_terms(p + dp, q + dq))
            - sum(compute_loss_terms(p - dp, q - dq))
        )
        / 2e-6
        for dp, dq in perturbations
    ]
    model = FactorModel(
        table("user_vectors", to_factor_rows(p)),
        table("doc_vectors", to_factor_rows(q)),
    )
    prior_vectors = table("doc_vectors", to_factor_rows(prior))
    pairs = table("cells", [(*index, count) for index, count in np.ndenumerate(edits)])
    updated_model = objective.joint_topic_step(
        pairs, model, prior_vectors, 1.0, REGULARIZED_OBJECTIVE
    )
    assert np.ravel(
        [
            p - collect_factor_matrix(updated_model.users)[1],
            q - collect_factor_matrix(updated_model.docs)[1],
        ]
    ) == approx(numerical_gradient, abs=1e-5)
    loss = objective.training_loss(
        table("cells", matrix_to_cells(edits)),
        model,
        prior_vectors,
        REGULARIZED_OBJECTIVE,
    )
    assert_rows_equal(
        loss, [(4, 4, *compute_loss_terms(p, q)[:3], sum(compute_loss_terms(p, q)[:3]))]
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        },
    ],
    ids=["default", "as on large data"],
)
def test_distributed_fit_matches_synchronous_gradient_descent(
    table, spark_settings, settings
):
    spark_settings(settings)
    rng = np.random.default_rng(1)
    edits = rng.geometric(0.4, (300, 320)) - 1
    cells = table("cells", matrix_to_cells(edits))
    embeddings = table("doc_vectors", to_factor_rows(rng.normal(size=(320, 6))))
    schedule = Schedule(
        steps=18, batch_cells=7, batch_pairs=3, rate=0.01, decay_steps=5, report_steps=8
    )
    training = prepare_training(cells, embeddings, schedule, dims=4)
    model, losses, n_clipped_updates = fit.fit_model(training, REGULARIZED_OBJECTIVE)
    assert n_clipped_updates == 0
    assert all(
        not get_inactive_rows(initial_factors).isEmpty()
        for initial_factors in (training.start.users, training.start.docs)
    )

    prior = collect_factor_matrix(training.start.docs)[1]
    expected = collect_factor_matrix(training.start.users)[1], prior
    samples = np.array(
        collect_sorted_rows(
            sample_batches(cells, cells, embeddings, schedule).samples(),
            "step",
            "user_id",
            "doc_id",
        )
    )
    for step in range(schedule.steps):
        batch = tuple(samples[samples[:, 0] == step, 1:].T)
        expected = dense.joint_step(
            edits, expected, prior, batch, schedule.rate_at(step), REGULARIZED_OBJECTIVE
        )
    assert collect_factor_matrix(model.users)[1] == approx(expected[0], abs=2e-6)
    assert collect_factor_matrix(model.docs)[1] == approx(expected[1], abs=2e-6)

    sample_fractions = {
        "user_share": objective.LOSS_USER_SHARE,
        "doc_share": objective.LOSS_DOC_SHARE,
    }
    final_loss = objective.training_loss(
        cells, model, training.start.docs, REGULARIZED_OBJECTIVE, **sample_fractions
    ).first()
    assert [loss.step for loss in losses] == [8, 16, 18] and losses[-1][1:] == approx(
        final_loss[2:], rel=1e-5
    )


def test_clips_only_overshooting_updates_and_only_when_enabled(table):
    edits = np.vstack([np.full(12, 500), np.eye(12, dtype=int)])
    embeddings = table(
        "doc_vectors", to_factor_rows(np.random.default_rng(4).normal(size=(12, 2)))
    )
    schedule = Schedule(steps=1, batch_pairs=0, rate=0.01)
    training = prepare_training(
        table("cells", matrix_to_cells(edits)), embeddings, schedule
    )
    p = collect_factor_matrix(training.start.users)[1]
    q = collect_factor_matrix(training.start.docs)[1]
    unclipped_factors = dense.joint_step(
        edits, (p, q), q, edits.nonzero(), schedule.rate
    )[0]

    unclipped_fit = fit.fit_model(
        replace(training, schedule=replace(schedule, shorten_overshoots=False))
    )
    assert unclipped_fit.shortened_moves == 0 and collect_factor_matrix(
        unclipped_fit.model.users
    )[1] == approx(unclipped_factors, abs=1e-5)
    clipped_fit = fit.fit_model(training)
    heavy_user_vector, *other_vectors = collect_factor_matrix(clipped_fit.model.users)[
        1
    ]
    assert clipped_fit.shortened_moves == 1 and np.array(other_vectors) == approx(
        unclipped_factors[1:], abs=1e-5
    )
    line_search_points = np.linspace(p[0], unclipped_factors[0], 10_001)
    user_losses = (
        dense.confidence(edits[0]) * (1 - line_search_points @ q.T) ** 2
    ).sum(1) + (line_search_points**2).sum(1)
    assert user_losses[-1] > user_losses[0] and heavy_user_vector == approx(
        line_search_points[user_losses.argmin()], abs=1e-3
    )


def test_batched_objectives_match_individual_fits(table):
    rng = np.random.default_rng(5)
    edits = np.vstack([np.full(40, 3_000), rng.geometric(0.6, (30, 40)) - 1])
    cells = table("cells", matrix_to_cells(edits))
    embeddings = table("doc_vectors", to_factor_rows(rng.normal(size=(60, 3))))
    training = prepare_training(
        cells, embeddings, Schedule(steps=5, batch_cells=200, batch_pairs=4, rate=0.01)
    )
    objectives = (
        Objective(),
        REGULARIZED_OBJECTIVE,
        Objective(confidence_gain=0.5, confidence_scale=300.0),
    )
    batched_fits = fit.fit_models(training, objectives)
    assert batched_fits[0].shortened_moves > batched_fits[2].shortened_moves == 0
    for batched_fit, individual_fit in zip(
        batched_fits, (fit.fit_model(training, objective) for objective in objectives)
    ):
        assert batched_fit.shortened_moves == individual_fit.shortened_moves
        assert np.array(batched_fit.losses) == approx(
            np.array(individual_fit.losses), rel=1e-6
        )
        assert_rows_equal(
            batched_fit.model.users,
            collect_sorted_rows(individual_fit.model.users),
            tolerance=1e-6,
        )
        assert_rows_equal(
            batched_fit.model.docs,
            collect_sorted_rows(individual_fit.model.docs),
            tolerance=1e-6,
        )


def test_task_count_scales_with_max_sampled_nodes_and_exceeds_one():
    def get_task_count(n_nodes, **schedule_kwargs):
        return count_tasks(n_nodes, 50, Schedule(**schedule_kwargs))

    assert (
        1
        < get_task_count(10)
        < get_task_count(10**5)
        < get_task_count(10**6)
        == get_task_count(10**9)
        < get_task_count(10**7, batch_cells=10**7)
        < 2_000
    )


def test_fit_is_stable_with_heavily_skewed_user(spark, table, tmp_path):
    edits = np.vstack(
        [np.full(60, 50_000), np.eye(60, dtype=int), np.eye(60, dtype=int)]
    )
    embeddings = table(
        "doc_vectors", to_factor_rows(np.random.default_rng(2).normal(size=(60, 5)))
    )
    model = topics.fit_joint_topics(
        table("cells", [*matrix_to_cells(edits), (999, 1, 1), (5, 999, 1)]),
        embeddings,
        tmp_path,
        dims=2,
        schedule=Schedule(steps=30, batch_pairs=20, rate=0.005, decay_steps=15),
        users=table("user_id long", zip(range(121))),
    )
    (user_ids, p), (doc_ids, q) = collect_factor_matrix(
        model.users
    ), collect_factor_matrix(model.docs)
    assert (user_ids, doc_ids) == (list(range(121)), list(range(60))) and np.abs(
        np.vstack([p, q])
    ).max() < 10
    store = ArtifactStore(spark, tmp_path)
    assert [loss["step"] for loss in store.read_record("losses")["losses"]] == [20, 30]
    parameters = store.read_record("parameters")
    assert (
        parameters.items()
        >= {
            "dims": 2,
            "rate": 0.005,
            "sparsity_weight": 0.1,
            "shorten_overshoots": True,
        }.items()
    )
    assert parameters["shortened_moves"] > 0


def test_diverging_fit_raises_without_writing_output(table, tmp_path):
    embeddings = table(
        "doc_vectors", to_factor_rows(np.random.default_rng(3).normal(size=(5, 3)))
    )
    options = {
        "objective": Objective(overlap_weight=1e6),
        "schedule": Schedule(steps=6, batch_pairs=0),
    }
    with pytest.raises(FloatingPointError):
        topics.fit_joint_topics(
            table("cells", [(1, 1, 1), (2, 2, 1)]), embeddings, tmp_path, **options
        )
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "make",
    [
        lambda: Objective(user_weight=-1),
        lambda: Objective(prior_weight="0.001"),
        lambda: Objective(overlap_weight=float("nan")),
        lambda: Objective(confidence_scale=0),
        lambda: Schedule(steps=0),
        lambda: Schedule(batch_cells=1.5),
        lambda: Schedule(rate=0),
        lambda: Schedule(shorten_overshoots="no"),
        lambda: topics.fit_joint_topics(None, None, "unused", dims=0),
        lambda: topics.tune_joint_topics(None, None, "unused", candidates=[]),
    ],
)
def test_rejects_invalid_arguments(make):
    with pytest.raises(ValueError):
        make()


def test_tuning_selects_highest_cohesion_within_error_margin():
    results = [
        ValidationResult(9, 99, error, cohesion)
        for error, cohesion in ((2.0, 10), (2.09, 11), (2.2, 30))
    ]
    assert topics.select_best_candidate(results, error_margin=0.05) == 1


def test_task_count_exceeds_cores_only_when_memory_requires_it():
    assert count_tasks(10**7, 50, Schedule(), cores=12) == 12
    assert count_tasks(10**7, 50, Schedule(), n_objectives=8, cores=12) == 24
    assert count_tasks(10, 50, Schedule(), cores=1) == 2
