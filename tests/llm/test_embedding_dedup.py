"""Test lattice-based locality-sensitive hashing against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import run_duckdb_query, with_conflicting_columns, write_table
from tests.support import assert_rows_equal, collect_sorted_rows
from thawline.llm import lattice, queries, queries_sql
from thawline.llm.embedding_dedup import similar_embeddings

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate another with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_two_nearest_lattice_points():
    points = np.random.default_rng(0).normal(0, 3, (2_000, 8))
    roots = lattice.shortest_vectors()
    nearest, second_nearest = lattice.decode_with_neighbour(points)
    assert (
        len(np.unique(roots, axis=0)) == 240
        and (np.square(roots).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    min_neighbour_distance = np.linalg.norm(
        (points - nearest)[:, None] - roots, axis=2
    ).min(axis=1)
    assert (np.linalg.norm(points - nearest, axis=1) <= min_neighbour_distance).all()
    assert np.linalg.norm(points - second_nearest, axis=1) == pytest.approx(
        min_neighbour_distance, abs=1e-6
    )


@pytest.mark.parametrize(
    ("n_vectors", "threshold"), [(1_000, 0.95), (10**7, 0.95), (10**5, 0.8)]
)
def test_hash_meets_target_recall_at_threshold(n_vectors, threshold):
    rng = np.random.default_rng(1)
    hasher = lattice.LatticeHash.tuned(n_vectors, threshold, recall=0.99, unrelated=0)
    base_vectors = units(rng.normal(size=(1_000, 64)))
    pairs = zip(
        hasher.cells(base_vectors).tolist(),
        hasher.cells(make_vectors_at_cosine(base_vectors, threshold, rng)).tolist(),
    )
    assert (
        np.mean(
            [
                not set(left_cells).isdisjoint(right_cells)
                for left_cells, right_cells in pairs
            ]
        )
        >= 0.975
    )


def test_clusters_and_borderline_pairs_have_no_duplicate_or_false_positive_links(table):
    rng = np.random.default_rng(2)
    base_vectors = units(rng.normal(size=(200, 32)))
    centroids = units(rng.normal(size=(2, 32)))
    clusters = make_vectors_at_cosine(
        centroids.repeat(120, axis=0), rng.uniform(0.955, 1, (240, 1)) ** 0.5, rng
    )
    below_threshold = make_vectors_at_cosine(base_vectors[100:], 0.9499, rng)
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:100], 0.9501, rng),
            below_threshold,
            clusters,
            clusters[:30],
            clusters[:10],
        ]
    )
    vectors = rng.permutation(
        np.vstack(
            [vectors, make_vectors_at_cosine(centroids.repeat(15, axis=0), 0.96, rng)]
        )
    )
    adjacency = vectors @ vectors.T >= 0.95
    reachable = adjacency
    for _ in range(4):
        reachable = reachable.astype(float) @ reachable > 0

    df = with_conflicting_columns(table(VECTORS_SCHEMA, enumerate(vectors.tolist())))
    _, n_links, component, _ = map(
        np.array, zip(*collect_sorted_rows(similar_embeddings(df, block_rows=40)))
    )
    expected_links = adjacency.sum(axis=1) - 1
    assert (
        n_links <= expected_links
    ).all() and n_links.sum() >= 0.99 * expected_links.sum()
    assert (
        reachable[np.arange(len(vectors)), component].all()
        and (component == reachable.argmax(axis=1)).mean() >= 0.99
    )


def test_tuning_on_mean_cosine_reduces_collisions_for_anisotropic_embeddings(
    table, monkeypatch
):
    rng = np.random.default_rng(8)
    base_vectors = make_vectors_at_cosine(
        np.eye(1, 64).repeat(1_500, axis=0), 0.8**0.5, rng
    )
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors[:50], 0.99, rng)]
    )
    calls = []
    original_tuned = lattice.LatticeHash.tuned
    monkeypatch.setattr(
        lattice.LatticeHash,
        "tuned",
        lambda *args: calls.append(args) or original_tuned(*args),
    )
    actual = collect_sorted_rows(
        similar_embeddings(table(VECTORS_SCHEMA, enumerate(vectors.tolist()))),
        "vec_id",
        "n_links",
    )
    cosines = vectors @ vectors.T
    assert actual == list(enumerate((cosines >= 0.95).sum(axis=1) - 1))

    [(_, threshold, recall, measured_cosine, _)] = calls
    assert measured_cosine == pytest.approx(
        cosines[np.triu_indices(len(vectors), 1)].mean()
    )

    def count_collisions(baseline_cosine):
        cell_sizes = np.unique_counts(
            original_tuned(10**8, threshold, recall, baseline_cosine).cells(
                base_vectors[:500]
            )
        ).counts
        return (cell_sizes * (cell_sizes - 1)).sum()

    assert count_collisions(measured_cosine) < count_collisions(0) / 10


def test_handles_edge_case_vectors_and_ids(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [3e200, 4e200]),
        (3, [3e-200, 4e-200]),
        (None, [3.0, 4.0]),
    ]
    rows += [(4, [3.0, 4.0, 0.0]), (5, [-3.0, -4.0]), *enumerate(invalid_vectors, 10)]
    assert_rows_equal(
        similar_embeddings(table(VECTORS_SCHEMA, rows)),
        [
            *[
                (1, 3, 1, True),
                (1, 3, 1, True),
                (2, 3, 1, False),
                (3, 3, 1, False),
                (None, 0, None, True),
            ],
            *[(vec_id, 0, vec_id, True) for vec_id in (4, 5, *range(10, 22))],
        ],
    )


def test_empty_input_returns_no_rows(table):
    assert collect_sorted_rows(similar_embeddings(table(VECTORS_SCHEMA, []))) == []


def test_query_matches_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(3)
    base_vectors = units(rng.normal(size=(100, 64)))
    vectors = [
        *np.vstack(
            [
                base_vectors,
                make_vectors_at_cosine(base_vectors[:10].repeat(5, axis=0), 0.995, rng),
            ]
        ).tolist(),
        None,
        [0.0] * 64,
    ]
    embedding = pa.array(vectors, pa.list_(pa.float32()))
    folder = write_table(
        tmp_path,
        "embeddings",
        vec_id=rng.permutation(len(vectors)),
        embedding=embedding,
    )
    assert_rows_equal(
        queries.embedding_groups(spark, folder),
        run_duckdb_query(folder, "embeddings", queries_sql.EMBEDDING_GROUPS),
    )


def test_high_dimensional_vectors_are_compared_without_truncation(table):
    rng = np.random.default_rng(7)
    base_vector = units(rng.normal(size=(1, 20_000)))
    same_prefix = base_vector * np.where(np.arange(20_000) < 18_000, 1, -1)
    vectors = np.vstack(
        [base_vector, make_vectors_at_cosine(base_vector, 0.999, rng), same_prefix]
    ).tolist()
    result_df = similar_embeddings(table(VECTORS_SCHEMA, enumerate(vectors)))
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]
