"""Expressions over dense vectors, which are stored as `array<double>`."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    expr,
    from_json,
    lit,
    rint,
    sqrt,
    transform,
    zip_with,
)

from thawline.functions.arrow import to_matrix, to_vectors

# Scores are rounded before ranking or thresholding so that summation order cannot affect tie-breaking.
SCORE_DECIMALS = 9

# Added to a norm before dividing by it, so that a zero vector stays zero.
NORM_EPSILON = 1e-60


def round_double(value: Column, decimals: int = SCORE_DECIMALS) -> Column:
    """Round a double without the decimal conversion of `F.round`. Never returns negative zero."""
    return rint(value * 10.0**decimals) / 10.0**decimals + 0.0


def array_literal(
    values: Sequence | np.ndarray, element_type: str = "double"
) -> Column:
    """Build an array literal as a single expression, regardless of its length."""
    elements = values.tolist() if isinstance(values, np.ndarray) else list(values)
    return from_json(lit(json.dumps(elements)), f"array<{element_type}>")


def zeros(dims: int) -> Column:
    """Return a zero vector with `dims` elements."""
    return array_repeat(lit(0.0), dims)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the inner product of two vectors."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def squared_norm(vector: Column | str) -> Column:
    """Compute the squared L2 norm of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def subtract_vectors(left: Column | str, right: Column | str) -> Column:
    """Subtract `right` from `left` element-wise."""
    return zip_with(left, right, lambda a, b: a - b)


def unit(vector: Column | str) -> Column:
    """L2-normalize a vector. A zero vector stays zero."""
    return aggregate(
        vector,
        lit(0.0),
        lambda acc, x: acc + x * x,
        lambda acc: transform(vector, lambda x: x / (sqrt(acc) + NORM_EPSILON)),
    )


def vector_sum(vector_col: str, dims: int, weight_col: str | None = None) -> Column:
    """Aggregate a vector column by element-wise sum, optionally weighted by another column.

    One plain `sum` per element keeps this a hash aggregate with partial aggregation before the shuffle.
    """
    factor = f"`{weight_col}` * " if weight_col else ""
    return expr(
        "array({})".format(
            ", ".join(f"sum({factor}`{vector_col}`[{i}])" for i in range(dims))
        )
    )


def batched_dot(left: Column | str, right: Column | str) -> Column:
    """Compute `dot` in Arrow batches, for tables with a row per cell. About twice as fast as interpreted lambdas."""

    @arrow_udf("double")
    def multiply(lhs: pa.Array, rhs: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "ij,ij->i", *(to_matrix(vectors, len(lhs[0])) for vectors in (lhs, rhs))
            )
        )

    return multiply(left, right)


def multiply_by_matrix(vector: Column | str, matrix: np.ndarray) -> Column:
    """Multiply each row vector by a small matrix, one Arrow batch at a time."""

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return to_vectors(to_matrix(vectors, len(matrix)) @ matrix)

    return multiply(vector)
