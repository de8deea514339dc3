"""The leading eigenpairs of X'X for a sparse matrix X, by randomised subspace iteration.

See Halko, Martinsson and Tropp, "Finding structure with randomness" (2011). X'X is never formed: a
thin basis is multiplied by X and X' until its eigenvalue estimates converge. A basis within the size
limit is broadcast, and an iteration is one scan of X with no shuffle of cells. A larger one stays
distributed. X is then stored in blocks by row and by column, and an iteration shuffles only vectors.
They are shuffled in single precision where the tolerance allows it; all sums use double precision.
If X has many cells, the basis is multiplied one column panel at a time, and its product with X is materialized
before multiplying by X'. This limits shuffle data on disk to one panel of one product at a time.
"""

import math
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    lit,
    sequence,
    struct,
    transform,
)

from thawline import defaults
from thawline.functions.arrow import to_vectors
from thawline.functions.hashing import random_fraction
from thawline.functions.vectors import multiply_by_matrix
from thawline.operators.blocks import CellBlocks
from thawline.operators.factors import gram, sum_over_batches
from thawline.operators.matrix import transpose
from thawline.session import run_concurrently
from thawline.sources.scratch import LoopState, materialize, temporary_tables

# At or above this tolerance, single-precision rounding error is at least a thousand times smaller than the tolerance.
_COARSE_TOLERANCE = 1e-4

# Below this panel width, the per-row overhead of a replicated vector outweighs its payload.
_MIN_PANEL_WIDTH = 20


@dataclass(frozen=True)
class SolverConfig:
    """Solver settings. Iteration stops once the relative change of every requested eigenvalue is within `tolerance`.

    A distributed basis is split into panels if shuffling one vector per cell would exceed `max_shuffle_bytes`.
    """

    tolerance: float = 0.005
    max_iterations: int = 200
    max_broadcast_bytes: int = 128 << 20
    seed: int = defaults.SEED
    max_shuffle_bytes: int = 1 << 30


@dataclass(frozen=True)
class Spectrum:
    """Descending eigenvalues (`values`), and `vectors` (`col_id`, `vec`) whose entry i corresponds to `values[i]`."""

    values: np.ndarray
    vectors: DataFrame


def leading_eigenpairs(
    matrix: DataFrame,
    k: int,
    *,
    centre_over: int = 0,
    solver: SolverConfig = SolverConfig(),
) -> Spectrum:
    """Compute the top `k` eigenvalues with orthonormal eigenvectors; fewer only if X has fewer columns.

    With `centre_over`, the columns are implicitly mean-centred over that many rows, so X stays sparse.
    The matrix is read more than once, so pass a materialized table. All tables written here are dropped
    except the result.
    """
    caller_context = copy_context()
    with temporary_tables():
        spectrum = _run_subspace_iteration(matrix, k, centre_over, solver)
        return Spectrum(
            spectrum.values, caller_context.run(materialize, spectrum.vectors)
        )


def _run_subspace_iteration(
    matrix: DataFrame, k: int, centre_over: int, solver: SolverConfig
) -> Spectrum:
    """Compute `leading_eigenpairs`. The returned vectors still depend on the iteration's temporary tables."""
    matrix = matrix.select("row_id", "col_id", F.col("value").cast("double"))
    columns = matrix.groupBy("col_id").agg(F.sum("value").alias("total"))
    n_cols = columns.count()
    if n_cols == 0:
        return Spectrum(
            np.zeros(0), columns.select("col_id", array("total").alias("vec"))
        )
    # Oversampling speeds up convergence where the spectrum is flat.
    width = min(n_cols, 2 * k + 20)
    table_basis = partial(
        _TableBasis,
        single=solver.tolerance >= _COARSE_TOLERANCE,
        room=solver.max_shuffle_bytes,
    )
    basis_factory = (
        _BroadcastBasis
        if 8 * n_cols * width <= solver.max_broadcast_bytes
        else table_basis
    )
    basis = basis_factory(
        matrix, columns, width, 1 / centre_over if centre_over else 0.0, solver.seed
    )

    previous_values = np.full(width, np.inf)
    for _ in range(solver.max_iterations):
        values, rotation = np.linalg.eigh(basis.project())
        values = np.maximum(values[::-1], 0.0)
        rotation = rotation[:, ::-1]
        converged = (
            np.abs(values - previous_values)
            <= solver.tolerance * values + 1e-12 * values[0]
        )
        if width == n_cols or values[0] == 0 or converged[:k].all():
            return Spectrum(values[:k], basis.vectors(rotation[:, :k]))
        # Shifting by half the smallest estimate damps the unwanted directions fastest.
        basis.advance(values[-1] / 2)
        previous_values = values
    raise ArithmeticError(
        f"the eigenvalues did not settle in {solver.max_iterations} iterations"
    )


class _BroadcastBasis:
    """A basis V small enough to broadcast. Its size also bounds the length of a row of X."""

    def __init__(
        self,
        matrix: DataFrame,
        columns: DataFrame,
        width: int,
        centring: float,
        seed: int,
    ) -> None:
        self._rows = materialize(
            matrix.groupBy("row_id")
            .agg(collect_list(struct("col_id", "value")).alias("cells"))
            .select("cells")
        )
        self._ids, self._totals = (
            column.to_numpy() for column in columns.toArrow().sort_by("col_id").columns
        )
        self._centring = centring
        self._basis = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(len(self._ids), width))
        ).Q

    def project(self) -> np.ndarray:
        """Compute X'XV and return V'X'XV."""
        broadcast_basis = self._rows.sparkSession.sparkContext.broadcast(
            (self._ids, self._basis.T.copy())
        )

        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            ids, basis_vectors = broadcast_basis.value
            row = batch["cells"].value_parent_indices().to_numpy()
            col_id, value = (
                field.to_numpy(zero_copy_only=False)
                for field in batch["cells"].flatten().flatten()
            )
            col = np.searchsorted(ids, col_id)
            projections = (
                np.bincount(row, value * vector[col]) for vector in basis_vectors
            )
            return np.array(
                [
                    np.bincount(col, value * projection[row], len(ids))
                    for projection in projections
                ]
            )

        product = sum_over_batches(self._rows, multiply_batch, self._basis.T.shape).T
        broadcast_basis.destroy()
        self._image = product - self._centring * np.outer(
            self._totals, self._totals @ self._basis
        )
        return self._basis.T @ self._image

    def advance(self, shift: float) -> None:
        """Replace V by an orthonormal basis of X'XV - shift * V."""
        self._basis = np.linalg.qr(self._image - shift * self._basis).Q

    def vectors(self, rotation: np.ndarray) -> DataFrame:
        """Return V multiplied by `rotation`."""
        table = pa.table(
            {"col_id": self._ids, "vec": to_vectors(self._basis @ rotation)}
        )
        return self._rows.sparkSession.createDataFrame(table)


class _TableBasis:
    """A distributed basis V of any size.

    Each iteration materializes the concatenation [V, X'XV, column totals]. All other quantities are
    linear combinations of those columns, and are derived from their small Gram matrix.
    """

    def __init__(
        self,
        matrix: DataFrame,
        columns: DataFrame,
        width: int,
        centring: float,
        seed: int,
        *,
        single: bool,
        room: int,
    ) -> None:
        self._sent, item_bytes = (
            (F.col("vec").cast("array<float>"), 4) if single else (F.col("vec"), 8)
        )
        n_panels = max(
            1,
            min(
                math.ceil(matrix.count() * width * item_bytes / room),
                width // _MIN_PANEL_WIDTH,
            ),
        )
        self._panel = dims = math.ceil(width / n_panels)
        self._images = LoopState(
            matrix.sparkSession, depth=n_panels, frees_shuffles=True
        )
        self._halfway = LoopState(matrix.sparkSession, frees_shuffles=True)
        block_builders = (
            partial(CellBlocks.of, cells, dims, number_bytes=item_bytes)
            for cells in (matrix, transpose(matrix))
        )
        self._by_row, self._by_column = run_concurrently(
            matrix.sparkSession, *block_builders
        )
        self._width, self._centring = width, centring
        self._state = LoopState(matrix.sparkSession, frees_shuffles=True)
        initial_vec = transform(
            sequence(lit(1), lit(width)),
            lambda i: random_fraction(seed, "basis", "col_id", i) - 0.5,
        )
        self._basis = self._state.replace(
            columns.withColumn("vec", initial_vec).withColumn("vec", self._sent)
        )

    def project(self) -> np.ndarray:
        """Compute X'XV and return V'X'XV."""
        width, joined = self._width, self._basis
        for offset in range(0, width, self._panel):
            joined = joined.join(
                self._image(offset).toDF("col_id", f"image_{offset}"), "col_id"
            )
        concatenated = concat(*joined.drop("col_id", "total").columns, array("total"))
        self._stored = self._state.replace(
            joined.select("col_id", "total", concatenated.alias("vec"))
        )
        self._gram = gram(self._stored, 2 * width + 1)
        basis_coeffs, image_coeffs, totals_coeffs = np.hsplit(
            np.eye(2 * width + 1), [width, 2 * width]
        )
        image_coeffs = image_coeffs - self._centring * totals_coeffs @ (
            totals_coeffs.T @ self._gram @ basis_coeffs
        )
        whitening = self._whitening(basis_coeffs)
        self._pick_basis, self._pick_image = (
            basis_coeffs @ whitening,
            image_coeffs @ whitening,
        )
        projected = self._pick_basis.T @ self._gram @ self._pick_image
        # Symmetrise, so that asymmetry from rounding adds no spurious variance to zero-variance directions.
        return (projected + projected.T) / 2

    def advance(self, shift: float) -> None:
        """Replace V by an orthonormal basis of X'XV - shift * V."""
        # Adding a small multiple of V keeps the basis full rank when the rank of X is below the basis width.
        ridge = 1e-6 * np.linalg.norm(
            self._pick_basis.T @ self._gram @ self._pick_image, 2
        )
        coeffs = self._pick_image + (ridge - shift) * self._pick_basis
        self._basis = self._state.replace(
            self._combine(coeffs @ self._whitening(coeffs)).withColumn(
                "vec", self._sent
            )
        )

    def vectors(self, rotation: np.ndarray) -> DataFrame:
        """Return V multiplied by `rotation`."""
        return self._combine(self._pick_basis @ rotation).drop("total")

    def _image(self, offset: int) -> DataFrame:
        """Compute X'XV for the panel that starts at basis column `offset`."""
        dims = min(self._panel, self._width - offset)
        row_products = self._by_row.times(
            self._basis.select("col_id", F.slice("vec", offset + 1, dims)), dims
        )
        row_products = row_products.withColumn("vec", self._sent)
        if dims == self._width:
            return self._by_column.times(row_products, dims)
        return self._images.replace(
            self._by_column.times(self._halfway.replace(row_products), dims)
        )

    def _combine(self, coeffs: np.ndarray) -> DataFrame:
        return self._stored.withColumn("vec", multiply_by_matrix("vec", coeffs))

    def _whitening(self, coeffs: np.ndarray) -> np.ndarray:
        """Return the matrix that orthonormalises the linear combination `coeffs` of the stored columns."""
        eigenvalues, eigenvectors = np.linalg.eigh(coeffs.T @ self._gram @ coeffs)
        return eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-15 * eigenvalues[-1]))
