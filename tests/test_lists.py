"""Tests for the candidate lists passed between stages of exact top-k search."""

import numpy as np

from tests.support import assert_rows_equal
from thawline.operators import scoring


def test_tile_returns_at_most_one_row_per_user_and_candidates_merge_across_batches(
    spark, table, spark_settings, monkeypatch
):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = np.random.default_rng(0)
    k = 12
    user_ids = [None, *range(1, 9)]
    users = rng.integers(-2, 3, (9, 4)).astype(float)
    docs = rng.integers(-2, 3, (120, 4)).astype(float)
    n_extra_rows = spark.sparkContext.accumulator(0)
    score_tile = scoring._score_tile

    def score_tile_spy(user_batch, *args):
        candidates = score_tile(user_batch, *args)
        n_extra_rows.add(max(0, len(candidates) - len(user_batch)))
        return candidates

    monkeypatch.setattr(scoring, "_score_tile", score_tile_spy)
    tables = table("user_vectors", zip(user_ids, users.tolist())), table(
        "doc_vectors", enumerate(docs.tolist())
    )
    ranking = scoring.top_docs(
        *tables, k, tiling=scoring.TilingConfig(block_docs=10, cluster_docs=20)
    )
    scores = users @ docs.T
    top_doc_ids = np.argsort(-scores, kind="stable")[:, :k]
    expected = [
        (user, pos + 1, doc, scores[user, doc])
        for (user, pos), doc in np.ndenumerate(top_doc_ids)
    ]
    assert_rows_equal(ranking.fillna(0, "user_id"), expected)
    assert n_extra_rows.value == 0
