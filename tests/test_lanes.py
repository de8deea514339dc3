"""Tests for doc replication in exact top-k search."""

import numpy as np

from tests.support import assert_rows_equal
from thawline.operators import scoring


def test_final_pass_uses_large_user_batches_without_replicating_docs(
    spark, table, monkeypatch
):
    rng = np.random.default_rng(0)
    k = 5
    replicated_columns = []
    users = rng.normal(size=(60, 12))
    docs = rng.normal(size=(400, 12))
    n_large_batches = spark.sparkContext.accumulator(0)
    score_tile = scoring._score_tile

    def score_tile_spy(user_batch, *args):
        n_large_batches.add(int(len(user_batch) > 40))
        return score_tile(user_batch, *args)

    monkeypatch.setattr(scoring, "_MAX_TILE_RESULTS", 20 * k)
    monkeypatch.setattr(scoring, "_score_tile", score_tile_spy)
    monkeypatch.setattr(
        scoring,
        "_spread",
        lambda df, n_copies: replicated_columns.extend(df.columns) or df,
    )
    tables = table("user_vectors", enumerate(users.tolist())), table(
        "doc_vectors", enumerate(docs.tolist())
    )
    ranking = scoring.top_docs(
        *tables, k, tiling=scoring.TilingConfig(block_docs=10, cluster_docs=20)
    )
    scores = users @ docs.T
    top_doc_ids = np.argsort(-scores)[:, :k]
    assert_rows_equal(
        ranking,
        [
            (user, pos + 1, doc, scores[user, doc])
            for (user, pos), doc in np.ndenumerate(top_doc_ids)
        ],
    )
    assert n_large_batches.value > 0 and "doc_id" not in replicated_columns
