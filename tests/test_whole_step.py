"""Tests for the number of joins in a gradient step over full factor tables."""

import numpy as np
from pytest import approx

from tests import dense
from tests.support import collect_factor_matrix
from thawline.operators.factors import FactorModel
from thawline.operators.joint import objective


def test_gradient_step_joins_batch_with_each_factor_table_once(
    table, capsys, monkeypatch
):
    rng = np.random.default_rng(0)
    original_materialize = objective.materialize
    edits, (p, q, prior) = rng.integers(0, 3, (6, 6)) * [1, 1, 1, 1, 1, 0], rng.normal(
        size=(3, 6, 3)
    )
    users_df = table("user_vectors", enumerate(p.tolist()))
    docs_df, prior_df = (
        table("doc_vectors", enumerate(vectors.tolist())) for vectors in (q, prior)
    )
    batch_df = table(
        "cells", [(*index, count) for index, count in np.ndenumerate(edits) if count]
    )

    monkeypatch.setattr(
        objective, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    updated_model = objective.joint_topic_step(
        batch_df, FactorModel(users_df, docs_df), prior_df, 0.01
    )
    updated_model.users.union(updated_model.docs).explain()
    # The other three joins are on id: the doc factors with their prior, and each factor table with its gradients.
    assert capsys.readouterr().out.count("Join") == 2 + 3
    expected = dense.joint_step(edits, (p, q), prior, edits.nonzero(), 0.01)
    assert collect_factor_matrix(updated_model.users)[1] == approx(
        expected[0]
    ) and collect_factor_matrix(updated_model.docs)[1] == approx(expected[1])
