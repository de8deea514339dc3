"""Tests for shuffle volume and temporary file cleanup in block matrix operations."""

from pathlib import Path

import numpy as np
from pytest import approx

from tests.support import collect_factor_matrix
from thawline.operators import decomposition, subspace
from thawline.operators.blocks import CellBlocks, count_blocks
from thawline.plans import topics
from thawline.sources.scratch import get_scratch_root, temporary_tables


def test_block_count_depends_on_distinct_neighbours_not_cell_count():
    assert count_blocks({1: 8_000_000}, 100_000, 4) >= 80
    assert count_blocks({100: 80_000}, 100_000, 4) == count_blocks({}, 100_000, 4) == 4
    assert count_blocks({1_000_000: 1_000}, 100_000, 4) == 400


def test_large_basis_is_shuffled_as_float32_and_shuffle_files_are_removed(
    spark, table, monkeypatch
):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    new_shuffle_files = []
    shuffled_dtypes = set()
    original_replace = subspace.LoopState.replace
    original_deliveries = CellBlocks.deliveries

    def list_shuffle_files():
        return {
            file.name
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def replace_spy(state, df):
        files_before = list_shuffle_files()
        materialized_df = original_replace(state, df)
        new_shuffle_files.extend(list_shuffle_files() - files_before)
        return materialized_df

    def deliveries_spy(blocks, vectors):
        shuffled_dtypes.add(vectors.dtypes[1][1])
        return original_deliveries(blocks, vectors)

    monkeypatch.setattr(subspace.LoopState, "replace", replace_spy)
    monkeypatch.setattr(CellBlocks, "deliveries", deliveries_spy)
    left_vectors, right_vectors = (
        np.linalg.qr(np.random.default_rng(0).normal(size=(size, 2))).Q
        for size in (40, 50)
    )
    cells_df = table(
        "matrix",
        [
            (*index, value)
            for index, value in np.ndenumerate(left_vectors * [5, 2] @ right_vectors.T)
        ],
    )
    svd = decomposition.truncated_svd(
        cells_df, 3, subspace.SolverConfig(max_broadcast_bytes=0)
    )
    assert shuffled_dtypes == {"array<float>"} and list_shuffle_files().isdisjoint(
        new_shuffle_files
    )
    vectors = collect_factor_matrix(svd.vectors)[1]
    assert svd.values == approx([5, 2, 0]) and vectors.T @ vectors == approx(
        np.diag([1, 1, 0]), abs=1e-7
    )


def test_basis_is_split_into_panels_above_shuffle_limit(table, monkeypatch):
    panel_widths = set()
    original_times = CellBlocks.times
    monkeypatch.setattr(
        CellBlocks,
        "times",
        lambda blocks, rows, dims: panel_widths.add(dims)
        or original_times(blocks, rows, dims),
    )
    matrix = np.random.default_rng(1).normal(size=(50, 41))
    cells_df = table(
        "matrix", [(*index, value) for index, value in np.ndenumerate(matrix)]
    )
    eigenpairs = subspace.leading_eigenpairs(
        cells_df,
        12,
        solver=subspace.SolverConfig(max_broadcast_bytes=0, max_shuffle_bytes=1),
    )
    vectors = collect_factor_matrix(eigenpairs.vectors)[1]
    assert panel_widths == {21, 20} and eigenpairs.values == approx(
        np.linalg.svd(matrix).S[:12] ** 2, rel=1e-5
    )
    assert vectors.T @ vectors == approx(np.eye(12), abs=1e-7)
    assert ((matrix @ vectors) ** 2).sum(axis=0) == approx(eigenpairs.values, rel=1e-5)


def test_decomposition_removes_shuffle_files_after_materializing_cells(
    spark, tmp_path, monkeypatch
):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    new_shuffle_files = []
    original_materialize = topics.materialize

    def list_shuffle_files():
        return {
            file.name
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def materialize_spy(df):
        files_before = list_shuffle_files()
        materialized_df = original_materialize(df)
        new_shuffle_files.append(list_shuffle_files() - files_before)
        return materialized_df

    monkeypatch.setattr(topics, "materialize", materialize_spy)
    cells_df = (
        spark.range(90)
        .selectExpr("id % 11 AS row_id", "id % 4 AS col_id")
        .groupBy("row_id", "col_id")
        .count()
    )
    topics.decompose_matrix(
        cells_df.withColumnRenamed("count", "value"), tmp_path, rank=2
    )
    assert len(new_shuffle_files) == 1 and list_shuffle_files().isdisjoint(
        new_shuffle_files[0]
    )


def test_panel_is_materialized_between_matrix_multiplications(
    table, monkeypatch, capsys
):
    original_replace = subspace.LoopState.replace
    monkeypatch.setattr(
        subspace.LoopState,
        "replace",
        lambda state, df: df.explain() or original_replace(state, df),
    )
    matrix = np.random.default_rng(2).normal(size=(45, 40))
    cells_df = table(
        "matrix", [(*index, value) for index, value in np.ndenumerate(matrix)]
    )
    eigenpairs = subspace.leading_eigenpairs(
        cells_df,
        10,
        solver=subspace.SolverConfig(max_broadcast_bytes=0, max_shuffle_bytes=1),
    )
    plans = capsys.readouterr().out.split("== Physical Plan ==")
    assert max(plan.count("FlatMapCoGroupsInArrow") for plan in plans) == 1
    assert eigenpairs.values == approx(np.linalg.svd(matrix).S[:10] ** 2, rel=1e-5)


def test_solver_removes_all_scratch_tables_except_eigenvectors(spark, table):
    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))
    matrix = np.random.default_rng(3).normal(size=(9, 6))
    cells_df = table(
        "matrix", [(*index, value) for index, value in np.ndenumerate(matrix)]
    )
    tables_before = set(scratch_dir.glob("table-*"))
    with temporary_tables():
        eigenpairs = subspace.leading_eigenpairs(
            cells_df, 3, solver=subspace.SolverConfig(max_broadcast_bytes=0)
        )
        assert len(set(scratch_dir.glob("table-*")) - tables_before) == 1
        assert abs(collect_factor_matrix(eigenpairs.vectors)[1]) == approx(
            abs(np.linalg.svd(matrix).Vh[:3].T), abs=1e-5
        )
    assert set(scratch_dir.glob("table-*")) <= tables_before
