"""Tests for sparse column inner products and the shuffles they require."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_rows_equal
from thawline.operators import column_products, decomposition, terms


@pytest.mark.parametrize(
    "group_cells", [1_000, 25, 3], ids=["few groups", "many groups", "columns too long"]
)
def test_column_products_match_numpy(table, monkeypatch, group_cells):
    monkeypatch.setattr(column_products, "_PRODUCTS_AT_ONCE", 20)
    matrix = np.random.default_rng(0).geometric(0.8, (40, 25)) - 1.0
    matrix[0] = -2
    cells = [
        (f"row {row}", f"{column:02d}", value)
        for (row, column), value in np.ndenumerate(matrix)
        if value
    ]
    cooccurrences = (matrix != 0).T.astype(int) @ (matrix != 0)
    products = matrix.T @ matrix
    sums = matrix.sum(axis=0)
    pairs = [(i, j, n) for (i, j), n in np.ndenumerate(np.triu(cooccurrences)) if n]
    products_df = column_products.column_products(
        table("row_id string, col_id string, value double", cells), group_cells
    )
    assert_rows_equal(
        products_df,
        [
            (f"{i:02d}", f"{j:02d}", n, products[i, j], sums[i], sums[j])
            for i, j, n in pairs
        ],
    )


def test_null_ids_and_empty_matrices_produce_no_pairs(table):
    cells_df = table(
        "matrix", [(1, 1, 2.0), (None, 1, 5.0), (None, 2, 1.0), (1, None, 3.0)]
    )
    assert_rows_equal(
        column_products.column_products(cells_df), [(1, 1, 1, 4.0, 7.0, 7.0)]
    )
    assert_rows_equal(decomposition.sparse_scatter(table("matrix", []), 0), [])


def test_sparse_scatter_does_not_shuffle_or_join_column_pairs(table, capsys):
    decomposition.sparse_scatter(
        table("matrix", [(n % 5, n % 7, 1.0) for n in range(20)]), 5
    ).explain()
    downstream_plan, arrow_node, _ = capsys.readouterr().out.partition("MapInArrow")
    assert (
        arrow_node
        and "Exchange" not in downstream_plan
        and "Join" not in downstream_plan
    )


@pytest.mark.parametrize("n_cells", [0, 1, 50_000])
def test_compression_round_trips_and_uses_under_three_bytes_per_cell(n_cells):
    rng = np.random.default_rng(0)
    columns = rng.integers(0, 500, n_cells)
    rows = rng.integers(0, 100_000, n_cells, np.int32)
    cells = pa.record_batch(
        {"col_id": columns, "value": np.log1p(columns), "row": rows}
    )
    cells = cells.sort_by([("col_id", "ascending"), ("row", "ascending")])
    compressed = column_products._compress_cells(cells)
    for actual, name in zip(
        column_products._decompress_cells(compressed), ("row", "col_id", "value")
    ):
        assert np.array_equal(actual, cells[name])
    assert len(compressed) < 1_000 + 3 * n_cells


def test_tf_idf_uses_broadcast_join_for_frequent_terms(
    table, spark_settings, monkeypatch, capsys
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(terms, "_MOST_BROADCAST_TERMS", 10)
    doc_freqs = {1: 20, 2: 8, 3: 2, 4: 1}
    counts_df = table(
        "term_counts",
        [
            (doc_id, term_id, 1)
            for term_id, doc_freq in doc_freqs.items()
            for doc_id in range(doc_freq)
        ],
    )
    scores_df = terms.tf_idf(
        counts_df, band=terms.FrequencyBand(min_docs=1, max_share=0.5)
    ).scores
    scores_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    in_band_rows = [
        (doc_id, term_id, doc_freq)
        for term_id, doc_freq in doc_freqs.items()
        if 1 < doc_freq < 10
        for doc_id in range(doc_freq)
    ]
    assert_rows_equal(
        scores_df,
        [
            (doc_id, term_id, doc_freq, np.log(2) * np.log(20 / doc_freq))
            for doc_id, term_id, doc_freq in in_band_rows
        ],
    )
