"""Check sparse matrix operations, TF-IDF and decompositions against NumPy."""

import math

import numpy as np
import pytest
from pytest import approx

from tests.support import assert_rows_equal, collect_sorted_rows, collect_factor_matrix
from thawline.operators import decomposition, factors, matrix, terms
from thawline.operators.subspace import SolverConfig
from thawline.plans import matrices, topics
from thawline.sources.artifacts import ArtifactStore

SOLVERS = {
    "broadcast": SolverConfig(tolerance=1e-6),
    "table": SolverConfig(tolerance=1e-6, max_broadcast_bytes=0),
}


def matrix_to_cells(values):
    return [(*index, float(value)) for index, value in np.ndenumerate(values) if value]


def make_matrix_with_spectrum(shape, singular_values):
    rng = np.random.default_rng(0)
    left, right = (
        np.linalg.qr(rng.normal(size=(size, len(singular_values)))).Q for size in shape
    )
    return left * singular_values @ right.T


def signed(vectors):
    return vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), range(vectors.shape[1])]
    )


def test_add_drops_zero_cells_and_multiply_matches_numpy(table):
    left, right = np.random.default_rng(1).integers(0, 3, (2, 6, 6))
    a = table("matrix", matrix_to_cells(left))
    b = table("matrix", matrix_to_cells(right))
    assert_rows_equal(
        matrix.matrix_add(a, matrix.matrix_scale(b, -1)), matrix_to_cells(left - right)
    )
    assert_rows_equal(
        matrix.matrix_multiply(a, matrix.transpose(b)), matrix_to_cells(left @ right.T)
    )
    assert_rows_equal(
        matrix.matrix_multiply(a, b, products_per_task=6), matrix_to_cells(left @ right)
    )


def test_sparse_scatter_centring_includes_empty_rows(table):
    values = np.vstack(
        [np.random.default_rng(3).geometric(0.8, (12, 9)) - 1, np.zeros((3, 9))]
    )
    means = values.mean(axis=0)
    cooccurrences = np.sign(values).T @ np.sign(values)
    scatter = (values - means).T @ (values - means)
    expected = [
        (i, j, n, means[i], means[j], scatter[i, j])
        for (i, j), n in np.ndenumerate(np.triu(cooccurrences))
        if n
    ]
    assert_rows_equal(
        decomposition.sparse_scatter(table("matrix", matrix_to_cells(values)), 15),
        expected,
    )
    assert not cooccurrences.all() and scatter[cooccurrences == 0] == approx(
        -15 * np.outer(means, means)[cooccurrences == 0]
    )


def test_inverse_frequency_weight_is_negative_when_column_sum_exceeds_row_count(table):
    weighted = matrix.inverse_frequency_weight(
        table("matrix", [(1, 1, 1.0), (2, 1, 2.0), (2, 2, 1.0)])
    )
    assert_rows_equal(
        weighted, [(1, 1, math.log(0.5)), (2, 1, 2 * math.log(0.5)), (2, 2, 0.0)]
    )


def test_long_row_round_trips_through_segments(table):
    cells = [(1, column, column + 1.0) for column in range(10)] + [(2, 7, 3.0)]
    segments = matrix.cells_to_row_segments(
        table("matrix", [*cells[::-1], (2, 1, 0.0)]), segment_columns=4
    )
    assert collect_sorted_rows(segments, "row_id", "segment") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    assert_rows_equal(
        matrix.merge_row_segments(segments),
        [(1, list(range(10)), list(range(1, 11))), (2, [7], [3])],
    )
    assert_rows_equal(matrix.rows_to_cells(segments), cells)


def test_normalization_returns_zeros_for_zero_columns_and_rows_equal_to_mean(table):
    vectors = table(
        "doc_vectors",
        [(1, [3.0, 0.0, 9.0]), (2, [0.0, 0.0, 1.0]), (3, [-3.0, 0.0, 5.0])],
    )
    assert collect_factor_matrix(factors.normalize_columns(vectors))[1][
        :, 1
    ].tolist() == [0, 0, 0]
    assert_rows_equal(
        factors.prepare_prior(vectors, 2),
        [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [-1.0, 0.0])],
    )


def test_tf_idf_uses_exclusive_frequency_bounds_and_counts_empty_docs(
    spark, table, tmp_path
):
    counts = table(
        "term_counts",
        [
            (doc, doc_freq, n)
            for doc_freq in (50, 60, 100)
            for doc in range(doc_freq)
            for n in (1, 2)
        ],
    )
    doc_index = table(
        "doc_id long, doc_idx long", [(doc, 999 - doc) for doc in range(1_000)]
    )
    result = matrices.build_tf_idf(counts, tmp_path, doc_index=doc_index)
    assert_rows_equal(
        result.scores,
        [(999 - doc, 0, math.log(4) * math.log(1_000 / 60)) for doc in range(60)],
    )
    expected_info = {
        "n_rows": 1_000,
        "n_cols": 1,
        "n_values": 60,
        "df_above": 50,
        "df_below": 100,
    }
    assert ArtifactStore(spark, tmp_path).read_record("info") == expected_info
    assert terms.tf_idf(
        counts, doc_index, floor_ratio=True
    ).scores.first().score == approx(math.log(4) * math.log(16))


@pytest.mark.parametrize(
    ("solver", "shape"),
    [("broadcast", (60, 40)), ("broadcast", (40, 60)), ("table", (60, 40))],
)
def test_truncated_svd_matches_numpy(table, solver, shape):
    values = make_matrix_with_spectrum(shape, [10, 6, 3, *np.linspace(1, 0.5, 37)])
    spectrum = decomposition.truncated_svd(
        table("matrix", matrix_to_cells(values)), 3, SOLVERS[solver]
    )
    expected = signed(np.linalg.svd(values).Vh[:3].T)
    assert spectrum.values == approx([10, 6, 3]) and collect_factor_matrix(
        spectrum.vectors
    )[1] == approx(expected, abs=1e-4)
    row_ids = table("row_id long", zip(range(shape[0] + 1)))
    embeddings = collect_factor_matrix(
        decomposition.project_rows(
            table("matrix", matrix_to_cells(values)), spectrum, rows=row_ids
        )
    )[1]
    assert embeddings == approx(np.vstack([values @ expected[:, 1:], [0, 0]]), abs=1e-4)


@pytest.mark.parametrize("solver", SOLVERS)
def test_components_beyond_matrix_rank_are_zero(table, solver):
    spectrum = decomposition.truncated_svd(
        table("matrix", matrix_to_cells(make_matrix_with_spectrum((50, 40), [5, 2]))),
        4,
        SOLVERS[solver],
    )
    assert spectrum.values == approx([5, 2, 0, 0])
    assert np.linalg.norm(collect_factor_matrix(spectrum.vectors)[1], axis=0) == approx(
        [1, 1, 0, 0]
    )


@pytest.mark.parametrize("solver", SOLVERS)
def test_pca_centring_includes_empty_rows(table, solver):
    values = np.vstack(
        [
            make_matrix_with_spectrum((50, 30), [10, 6, *np.linspace(1, 0.5, 28)]) + 1,
            np.zeros((10, 30)),
        ]
    )
    spectrum = decomposition.principal_components(
        table("matrix", matrix_to_cells(values)), 60, 2, SOLVERS[solver]
    )
    _, singular_values, right_vectors = np.linalg.svd(values - values.mean(axis=0))
    assert spectrum.values == approx(singular_values[:2] ** 2)
    assert collect_factor_matrix(spectrum.vectors)[1] == approx(
        signed(right_vectors[:2].T), abs=1e-4
    )


def test_top_eigenvectors_preserves_eigenvalue_signs(table):
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(40, 40))).Q
    symmetric = basis * [-9, 5, -5, *np.linspace(-1, 1, 37)] @ basis.T
    spectrum = decomposition.top_eigenvectors(
        table("matrix", matrix_to_cells(symmetric)), 3, SOLVERS["broadcast"]
    )
    vectors = collect_factor_matrix(spectrum.vectors)[1]
    assert sorted(spectrum.values) == approx([-9, -5, 5])
    assert symmetric @ vectors == approx(vectors * spectrum.values, abs=1e-4)


def test_lift_eigenvectors_drops_zero_variance_components(table):
    loadings = decomposition.lift_eigenvectors(
        table("matrix", matrix_to_cells([[4, 0, 1], [0, 2, 1]])), 3
    )
    assert_rows_equal(
        loadings,
        [
            (column, 0, loading / 2**0.5, 10.0)
            for column, loading in enumerate([4, -2, 0])
        ],
    )
    assert decomposition.lift_eigenvectors(
        table("matrix", matrix_to_cells([[4, 1]])), 3
    ).isEmpty()


@pytest.mark.parametrize(
    ("n_rows", "solver"),
    [
        (1_010, SolverConfig()),
        (30, SolverConfig(tolerance=1e-9, max_broadcast_bytes=10_000)),
    ],
    ids=["tall", "iterated"],
)
def test_row_gram_and_lift_eigenvectors_have_no_row_limit(table, n_rows, solver):
    values = np.zeros((n_rows, 6))
    values[np.arange(n_rows), np.arange(n_rows) % 6] = np.random.default_rng(
        0
    ).integers(1, 9, n_rows)
    cells = table("matrix", matrix_to_cells(values))
    centred = values - values.mean(axis=0)
    i, j, products = (
        column.to_numpy() for column in decomposition.row_gram(cells).toArrow().columns
    )
    assert len(products) == n_rows**2 and np.allclose(
        products, (centred @ centred.T)[i, j]
    )

    left_vectors, singular_values, _ = np.linalg.svd(centred, full_matrices=False)
    loadings = (
        centred.T
        @ (
            left_vectors
            * np.sign(
                left_vectors[np.abs(left_vectors).round(9).argmax(axis=0), range(6)]
            )
        )[:, :2]
    )
    expected = [
        (*index, loading, singular_values[index[1]] ** 2)
        for index, loading in np.ndenumerate(loadings)
    ]
    assert_rows_equal(
        decomposition.lift_eigenvectors(cells, 2, solver), expected, tolerance=1e-6
    )


def test_zero_counts_are_excluded_from_tf_idf_and_document_frequency(table):
    counts = [(doc, 7, int(doc < 4)) for doc in range(7)] + [
        (doc, 8, 1) for doc in range(20)
    ]
    weights = terms.tf_idf(
        table("term_counts", counts),
        band=terms.FrequencyBand(min_docs=1, max_share=0.5),
    )
    assert_rows_equal(
        weights.scores, [(doc, 7, 4, math.log(2) * math.log(5)) for doc in range(4)]
    )
    assert collect_sorted_rows(
        terms.document_frequency(table("term_counts", counts))
    ) == [(7, 4, 4), (8, 20, 20)]


def test_decomposition_options_apply_in_order(table, tmp_path):
    counts = np.random.default_rng(4).geometric(0.6, (12, 9)) - 1
    row_ids = table("row_id long", zip([*range(8), 3, None]))
    options = {"rows": row_ids, "transpose": True, "binarize": True, "weight": True}
    result = topics.decompose_matrix(
        table("matrix", matrix_to_cells(counts)), tmp_path, rank=3, **options
    )
    binarized = counts[:8].T[counts[:8].any(axis=0)] > 0
    weighted = binarized * np.log(len(binarized) / (1 + binarized.sum(axis=0)))
    assert result.spectrum.values == approx(np.linalg.svdvals(weighted)[:3])
    assert collect_factor_matrix(result.embeddings)[1] == approx(
        weighted @ collect_factor_matrix(result.spectrum.vectors)[1][:, 1:]
    )


@pytest.mark.parametrize("rank", [0, 1_001])
def test_rejects_out_of_range_rank(spark, tmp_path, rank):
    with pytest.raises(ValueError):
        topics.learn_content_prior(spark, tmp_path, tmp_path, rank=rank)
