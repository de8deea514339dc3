"""Singular vectors and principal components of sparse matrices."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    concat,
    lit,
    max_by,
    posexplode,
    signum,
    struct,
)

from thawline import defaults
from thawline.functions.vectors import array_literal, multiply_by_matrix, zeros
from thawline.operators.column_products import column_products
from thawline.operators.factors import (
    fill_missing_vectors,
    gram,
    scale_topics,
    explode_topics,
    weighted_sums,
)
from thawline.operators.matrix import (
    as_matrix,
    encode_ids,
    matrix_multiply,
    matrix_scale,
    transpose,
)
from thawline.operators.ordering import dense_index
from thawline.operators.subspace import SolverConfig, Spectrum, leading_eigenpairs
from thawline.sources.scratch import frees_unread_tables, materialize
from thawline.sources.tables import create_local_dataframe

# Eigenvalues below this fraction of the largest are treated as rounding noise.
_NOISE_TOLERANCE = 1e-12

_BYTES_PER_CELL = 24


def validate_rank(rank: int) -> None:
    """Raise `ValueError` if the rank is below 1 or would produce unreasonably wide vectors."""
    if not 1 <= rank <= defaults.MAX_SVD_RANK:
        raise ValueError(
            f"the rank must lie between 1 and {defaults.MAX_SVD_RANK}, not {rank}"
        )


def truncated_svd(
    matrix: DataFrame,
    rank: int = defaults.SVD_RANK,
    solver: SolverConfig = SolverConfig(),
) -> Spectrum:
    """Compute the top `rank` singular values and right singular vectors, zero-padded beyond the matrix's rank.

    The solver iterates on the smaller dimension. The matrix is read several times, so materialize it first.
    """
    validate_rank(rank)
    n_rows, n_cols = matrix.agg(
        approx_count_distinct("row_id"), approx_count_distinct("col_id")
    ).first()
    eigenpairs = leading_eigenpairs(
        transpose(matrix) if n_rows < n_cols else matrix, rank, solver=solver
    )
    values = np.sqrt(eigenpairs.values[: _count_above_noise(eigenpairs.values)])
    vectors = eigenpairs.vectors.withColumn("vec", F.slice("vec", 1, len(values)))
    if n_rows < n_cols:
        scaled_left = scale_topics(vectors, 1 / values).toDF("row_id", "vec")
        vectors = materialize(
            weighted_sums(
                matrix,
                scaled_left,
                on="row_id",
                by="col_id",
                weight="value",
                dims=len(values),
            )
        )
    n_missing = rank - len(values)
    return Spectrum(
        np.pad(values, (0, n_missing)),
        _normalize_signs(vectors).withColumn("vec", concat("vec", zeros(n_missing))),
    )


def project_rows(
    matrix: DataFrame,
    spectrum: Spectrum,
    *,
    rows: DataFrame | None = None,
    drop_first: bool = True,
) -> DataFrame:
    """Project each row onto the spectrum's vectors, returning (`row_id`, `vec`).

    Empty rows listed in `rows` get zero vectors. The first component of an uncentred matrix mostly
    reflects row magnitude, so it is dropped by default.
    """
    n_dropped = int(drop_first)
    dims = len(spectrum.values) - n_dropped
    components = spectrum.vectors.withColumn("vec", F.slice("vec", 1 + n_dropped, dims))
    embeddings = weighted_sums(
        matrix, components, on="col_id", by="row_id", weight="value", dims=dims
    )
    return (
        embeddings
        if rows is None
        else fill_missing_vectors(rows, embeddings, "row_id", dims)
    )


def principal_components(
    matrix: DataFrame, n_rows: int, k: int, solver: SolverConfig = SolverConfig()
) -> Spectrum:
    """Compute the top `k` eigenpairs of the column scatter matrix, centred over `n_rows` rows including empty ones."""
    validate_rank(k)
    eigenpairs = leading_eigenpairs(matrix, k, centre_over=n_rows, solver=solver)
    return Spectrum(eigenpairs.values, _normalize_signs(eigenpairs.vectors))


def top_eigenvectors(
    matrix: DataFrame, k: int, solver: SolverConfig = SolverConfig()
) -> Spectrum:
    """Compute the `k` largest-magnitude eigenpairs of a symmetric matrix, preserving eigenvalue signs.

    The singular vectors span the same subspace but may mix eigenvectors whose eigenvalues differ only
    in sign, so the matrix is diagonalised again within that subspace (Rayleigh-Ritz).
    """
    validate_rank(k)
    subspace = leading_eigenpairs(matrix, 2 * k, solver=solver)
    dims = len(subspace.values)
    projected = project_rows(matrix, subspace, drop_first=False).toDF("col_id", "image")
    stacked = subspace.vectors.join(projected, "col_id").select(
        concat("vec", "image").alias("vec")
    )
    values, rotation = np.linalg.eigh(gram(stacked, 2 * dims)[:dims, dims:])
    top_indices = np.argsort(-np.abs(values), kind="stable")[:k]
    vectors = subspace.vectors.withColumn(
        "vec", multiply_by_matrix("vec", rotation[:, top_indices])
    )
    return Spectrum(values[top_indices], _normalize_signs(vectors))


def explode_components(
    vectors: DataFrame, values: np.ndarray, *, weight: str, value: str, first: int = 0
) -> DataFrame:
    """Explode vectors to one row per id and `component`, numbered from `first`, and add each component's value."""
    exploded = explode_topics(vectors, "component", weight).withColumn(
        "component", col("component") + first
    )
    return exploded.withColumn(value, array_literal(values)[col("component")])


@frees_unread_tables
def sparse_scatter(matrix: DataFrame, n_rows: int) -> DataFrame:
    """Compute the centred column scatter matrix of a sparse matrix with `n_rows` rows, including empty ones.

    Returns (`col_i`, `col_j`, `n_shared`, `mean_i`, `mean_j`, `scatter`) for column pairs `col_i` <= `col_j`
    that share a row. The remaining entries are implied: the matrix is symmetric, and any other pair's scatter is
    -`n_rows` * `mean_i` * `mean_j`. Centring is applied after aggregation, so the matrix stays sparse.
    """
    matrix = materialize(matrix.select("row_id", "col_id", col("value").cast("double")))
    pairs = column_products(matrix).withColumns(
        {f"mean_{side}": col(f"sum_{side}") / n_rows for side in "ij"}
    )
    scatter = col("product") - n_rows * col("mean_i") * col("mean_j")
    return pairs.select(
        "col_i", "col_j", "n_shared", "mean_i", "mean_j", scatter.alias("scatter")
    )


@frees_unread_tables
def row_gram(matrix: DataFrame) -> DataFrame:
    """Compute the row Gram matrix (`row_i`, `row_j`, `gram`) of the column-centred matrix.

    With mean row m, each entry is x.y + a(x) + a(y), where a(x) = m.m / 2 - x.m. Augmenting both operands
    of a single sparse product with two columns adds those terms without densifying the matrix.
    """
    matrix = materialize(matrix.select("row_id", "col_id", col("value").cast("double")))
    n_rows = max(matrix.select("row_id").distinct().count(), 1)
    means = matrix.groupBy("col_id").agg((F.sum("value") / n_rows).alias("factor"))
    dot_with_mean = materialize(
        matrix_scale(matrix, means).groupBy("row_id").agg(F.sum("value").alias("along"))
    )
    offset = (dot_with_mean.agg(avg("along")).first()[0] or 0.0) / 2 - col("along")

    def augment(*extra_cols: Column) -> DataFrame:
        extra_cells = dot_with_mean.select(
            "row_id", posexplode(array(*extra_cols)).alias("extra", "value")
        )
        cells = matrix.unionByName(extra_cells, allowMissingColumns=True)
        return cells.select(
            "row_id", struct("col_id", "extra").alias("col_id"), "value"
        )

    product = matrix_multiply(
        augment(offset, lit(1.0)), transpose(augment(lit(1.0), offset))
    )
    return product.toDF("row_i", "row_j", "gram")


@frees_unread_tables
def lift_eigenvectors(
    matrix: DataFrame, k: int, solver: SolverConfig = SolverConfig(tolerance=1e-12)
) -> DataFrame:
    """Compute a wide matrix's PCA loadings (`col_id`, `component`, `loading`, `eigenvalue`) from its row Gram matrix.

    The centred columns are projected onto each unit eigenvector of `row_gram`, signed so that its largest
    entry is positive. The loadings are not normalised: their squares sum to the eigenvalue.
    Zero-variance components are dropped.
    """
    validate_rank(k)
    matrix = materialize(matrix)
    row_index = dense_index(matrix, "row_id", "row_idx")
    indexed = materialize(
        as_matrix(encode_ids(matrix, row_index), "row_idx", "col_id", "value")
    )
    gram_matrix = materialize(row_gram(indexed).toDF("row_id", "col_id", "value"))
    eigenpairs = _largest_eigenpairs(gram_matrix, row_index.count(), k, solver)
    sum_squares = matrix.agg(F.sum(col("value") ** 2)).first()[0] or 0.0
    values = eigenpairs.values[eigenpairs.values > _NOISE_TOLERANCE * sum_squares]

    magnitude_key = struct(F.round(F.abs("weight"), 9), -col("col_id"))
    signs = (
        explode_topics(eigenpairs.vectors)
        .groupBy("topic")
        .agg(signum(max_by("weight", magnitude_key)))
        .collect()
    )
    eigenvectors = scale_topics(
        eigenpairs.vectors, [sign for _, sign in sorted(signs)]
    ).toDF("row_id", "vec")
    # Each eigenvector's entries sum to 0, so the column means cancel out of the product.
    loadings = weighted_sums(
        indexed,
        eigenvectors,
        on="row_id",
        by="col_id",
        weight="value",
        dims=len(values),
    )
    return explode_components(loadings, values, weight="loading", value="eigenvalue")


def _largest_eigenpairs(
    gram_matrix: DataFrame, size: int, k: int, solver: SolverConfig
) -> Spectrum:
    """Compute the top `k` eigenpairs of a zero-indexed Gram matrix, on the driver if small, otherwise iteratively."""
    if _BYTES_PER_CELL * size**2 > solver.max_broadcast_bytes:
        return top_eigenvectors(gram_matrix, k, solver)
    rows, columns, entries = (
        column.to_numpy() for column in gram_matrix.toArrow().columns
    )
    dense = np.zeros((size, size))
    dense[rows, columns] = entries
    values, eigenvectors = np.linalg.eigh(dense)
    vectors = enumerate(eigenvectors[:, ::-1][:, :k].tolist())
    return Spectrum(
        values[::-1][:k],
        create_local_dataframe(
            gram_matrix.sparkSession, vectors, "col_id long, vec array<double>"
        ),
    )


def _normalize_signs(vectors: DataFrame) -> DataFrame:
    """Make each component's largest-magnitude entry positive, since a sign flip would swap its question's poles."""
    extremes = (
        explode_topics(vectors)
        .groupBy("topic")
        .agg(F.max("weight"), F.min("weight"))
        .collect()
    )
    return scale_topics(
        vectors,
        [
            1.0 if max_weight >= -min_weight else -1.0
            for _, max_weight, min_weight in sorted(extremes)
        ],
    )


def _count_above_noise(eigenvalues: np.ndarray) -> int:
    return int((eigenvalues > _NOISE_TOLERANCE * eigenvalues.max(initial=0.0)).sum())
