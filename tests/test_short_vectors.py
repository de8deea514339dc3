"""Tests for scoring user vectors of different lengths in one tile."""

import numpy as np
import pyarrow as pa

from thawline.operators import scoring


def test_short_vectors_use_truncated_doc_vectors_and_respect_exclusions(monkeypatch):
    rng = np.random.default_rng(0)
    call_shapes = []
    original_best_products = scoring.best_products
    docs = rng.integers(-9, 10, (200, 6)).astype(float)
    users = [rng.integers(-3, 4, length).astype(float) for length in (6, 2, 6, 2, 3)]
    rankings = [
        np.argsort(-docs[:, : len(user)] @ user, kind="stable").tolist()
        for user in users
    ]

    def best_products_spy(users, docs, *args):
        call_shapes.append((len(users), docs.shape[1]))
        return original_best_products(users, docs, *args)

    monkeypatch.setattr(scoring, "best_products", best_products_spy)
    user_rows = [
        {"user_id": n, "vec": user.tolist(), "banned": None}
        for n, user in enumerate(users)
    ]
    user_block = pa.Table.from_pylist(
        [*user_rows, {"user_id": 3, "banned": rankings[3][:2]}]
    )
    user_block = user_block.append_column(
        "floor", pa.nulls(6, pa.float64())
    ).append_column("floor_doc", pa.nulls(6, pa.int64()))
    actual = scoring._score_tile(
        user_block,
        pa.table({"doc_id": range(200), "vec": docs.tolist()}),
        4,
        ["user_id"],
    )
    expected = [
        ranking[2:6] if user == 3 else ranking[:4]
        for user, ranking in enumerate(rankings)
    ]
    assert (
        call_shapes == [(2, 2), (1, 3), (2, 6)]
        and actual.sort_by("user_id")["doc_ids"].to_pylist() == expected
    )
