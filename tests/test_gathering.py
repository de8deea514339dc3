"""Tests for shuffle behaviour when joining cells to their factor vectors."""

import pytest

from tests.support import assert_rows_equal
from thawline.operators.factors import FactorModel
from thawline.operators.joint import objective


def test_with_predictions_explodes_cells_after_last_shuffle(
    table, spark_settings, capsys
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cells = table("cells", [(user, doc, 1) for user in range(4) for doc in range(3)])
    users, docs = (
        table(schema, [(n, [n, 1.0]) for n in range(4)])
        for schema in ("user_vectors", "doc_vectors")
    )
    predictions = objective.with_predictions(cells, FactorModel(users, docs))
    predictions.explain()
    downstream_plan, generate_node, _ = capsys.readouterr().out.partition(
        "Generate inline"
    )
    assert (
        generate_node
        and "Exchange" not in downstream_plan
        and "Sort" not in downstream_plan
    )
    assert_rows_equal(
        predictions,
        [(user, doc, 1, user * doc + 1.0) for user in range(4) for doc in range(3)],
    )
