"""Check top-k inner product search against brute-force scoring of every user-doc pair."""

import numpy as np
import pyarrow as pa
import pytest

from tests.dense import Dense, doc_vectors, normalize_rows
from tests.support import (
    assert_rows_equal,
    data_dir,
    collect_sorted_rows,
    run_duckdb_query,
)
from thawline.functions.arrow import to_vectors
from thawline.operators.scoring import DocBlocks, TilingConfig, top_docs
from thawline.sources.scratch import materialize


@pytest.fixture(scope="module")
def problem():
    """Build inputs with coarse weights to force ties, zero and duplicate vectors, and a user with most docs excluded."""
    rng = np.random.default_rng(0)
    users = rng.integers(-3, 4, (40, 4)) / 3
    docs = (rng.normal(size=(150, 4)) * rng.random((150, 1))).round(1)
    users[0], docs[::7], docs[1::3] = 0, 0, docs[1]
    excluded = {(1, doc) for doc in range(3, 150)} | {(2, doc) for doc in range(150)}
    excluded |= set(map(tuple, rng.integers((40, 150), size=(600, 2)).tolist()))
    return users, docs, excluded


@pytest.fixture(scope="module")
def frames(table, problem):
    users, docs, excluded = problem
    return (
        table("user_vectors", enumerate(users.tolist())),
        table("doc_vectors", enumerate(docs.tolist())),
        table(
            "user_id long, doc_id long", [*excluded, *excluded, (3, 9_999), (9_999, 3)]
        ),
    )


def brute_force_top_k(users, docs, excluded, k):
    rows = []
    for user, scores in enumerate((users @ docs.T).round(9)):
        ranked = [
            doc
            for doc in np.argsort(-scores, kind="stable")[: k + len(excluded)]
            if (user, doc) not in excluded
        ]
        rows += [(user, pos, doc, scores[doc]) for pos, doc in enumerate(ranked[:k], 1)]
    return rows


@pytest.mark.parametrize(
    ("tiling", "k"),
    [
        (TilingConfig(), 5),
        (TilingConfig(), 200),
        (TilingConfig(12, 7, 12), 5),
        (TilingConfig(12, 7), 30),
    ],
    ids=str,
)
def test_top_docs_matches_brute_force_for_any_tiling(problem, frames, tiling, k):
    users, docs, excluded = frames
    assert_rows_equal(
        top_docs(users, docs, k, excluded=excluded, tiling=tiling),
        brute_force_top_k(*problem, k),
    )


def test_prunes_blocks_whose_norm_bound_is_below_score_threshold(table):
    blocks = DocBlocks.exact(
        table("doc_vectors", [(doc, [float(doc)]) for doc in range(40)]),
        TilingConfig(10),
    )
    threshold_rows = [(1, [2.0], 38.0), (2, [2.0], 59.0), (3, [2.0], None)]
    users = table(
        "user_id long, vec array<double>, floor double", threshold_rows
    ).withColumn("route", blocks.route)
    assert_rows_equal(
        users.select("user_id", *blocks.waves),
        [(1, [0], [1, 2]), (2, [0], []), (3, [0], [1, 2, 3])],
    )


def test_search_is_exact_and_prunes_most_blocks_for_clustered_unit_vectors(table):
    rng = np.random.default_rng(1)
    centroids = normalize_rows(rng.normal(size=(12, 16)))
    users, docs = (
        normalize_rows(centroids.repeat(n, axis=0) + rng.normal(0, 0.05, (12 * n, 16)))
        for n in (3, 200)
    )
    docs[1::2] = docs[::2]
    blocks = DocBlocks.exact(
        table("doc_vectors", enumerate(docs.tolist())),
        TilingConfig(200, cluster_docs=50),
    )
    expected = brute_force_top_k(users, docs, set(), 15)
    assert_rows_equal(
        blocks.search(table("user_vectors", enumerate(users.tolist())), 15), expected
    )

    threshold_rows = [
        (users[user].tolist(), score) for user, pos, _, score in expected if pos == 15
    ]
    routed_users = table("vec array<double>, floor double", threshold_rows).withColumn(
        "route", blocks.route
    )
    blocks_scanned = [
        sum(map(len, phases))
        for phases in collect_sorted_rows(routed_users.select(*blocks.waves))
    ]
    assert (
        np.mean(blocks_scanned) < 0.25 * blocks.docs.select("block").distinct().count()
    )


def test_cold_start_search_is_exact_and_prunes_most_blocks_for_near_duplicate_docs(
    spark, table
):
    rng = np.random.default_rng(2)
    docs = np.tile(doc_vectors(data_dir("sf0.1"))[1], (4, 1))
    docs += rng.normal(0, 0.01, docs.shape)
    replies_sql = """SELECT user_id, question, arg_max(rating, reply_id) / 3 FROM replies
        WHERE question BETWEEN 0 AND 49 AND abs(rating) BETWEEN 1 AND 3 GROUP BY ALL"""
    users = Dense.of(
        run_duckdb_query(data_dir("sf0.1"), replies_sql), columns=range(50)
    ).values[:60]
    vectors = spark.createDataFrame(
        pa.table({"doc_id": np.arange(len(docs)), "vec": to_vectors(docs)})
    )
    blocks = DocBlocks.exact(materialize(vectors), TilingConfig(1_024))
    expected = brute_force_top_k(users, docs, set(), 20)
    assert_rows_equal(
        blocks.search(table("user_vectors", enumerate(users.tolist())), 20), expected
    )

    threshold_rows = [
        (users[user].tolist(), score) for user, pos, _, score in expected if pos == 20
    ]
    routed_users = table("vec array<double>, floor double", threshold_rows).withColumn(
        "route", blocks.route
    )
    blocks_scanned = [
        sum(map(len, phases))
        for phases in collect_sorted_rows(routed_users.select(*blocks.waves))
    ]
    assert np.mean(blocks_scanned) < 0.5 * len(docs) / 1_024


def test_top_docs_returns_no_rows_for_empty_docs(table, frames):
    assert collect_sorted_rows(top_docs(frames[0], table("doc_vectors", []), 5)) == []
