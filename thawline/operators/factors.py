"""Operators on factor tables, which have an id and a dense vector `vec` per row."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    posexplode_outer,
    size,
    transform,
    zip_with,
)

from thawline.functions.arrow import to_matrix
from thawline.functions.vectors import (
    array_literal,
    subtract_vectors,
    round_double,
    unit,
    vector_sum,
    zeros,
)
from thawline.operators.joins import join_by_key
from thawline.session import get_max_tasks
from thawline.sources.tables import create_local_dataframe

_VALUES_PER_CHUNK = 16_384
_PARTIAL_SUM_VALUES = 8_000_000


@dataclass(frozen=True)
class FactorModel:
    """User factors (`user_id`, `vec`) and doc factors (`doc_id`, `vec`) in the same latent space."""

    users: DataFrame
    docs: DataFrame


def get_vector_size(factors: DataFrame) -> int:
    """Return the vector dimension, or 0 if the table is empty."""
    first_row = factors.select(size("vec")).first()
    return first_row[0] if first_row else 0


def truncate_topics(factors: DataFrame, n_topics: int | None) -> DataFrame:
    """Truncate vectors to their first `n_topics` topics. Keep all if it is `None` or exceeds the vector size."""
    if n_topics is None:
        return factors
    if n_topics < 1:
        raise ValueError(f"at least one topic is needed, not {n_topics}")
    return factors.withColumn("vec", F.slice("vec", 1, n_topics))


def explode_topics(
    factors: DataFrame, topic: str = "topic", weight: str = "weight"
) -> DataFrame:
    """Explode vectors to one row per entry, with a zero-based topic index."""
    # A plain posexplode makes Spark add a filter on the vector, which evaluates it a second time.
    return (
        factors.select("*", posexplode_outer("vec").alias(topic, weight))
        .drop("vec")
        .filter(isnotnull(topic))
    )


def round_factors(factors: DataFrame) -> DataFrame:
    """Round every weight to the same precision as scores."""
    return factors.withColumn(
        "vec", transform("vec", lambda weight: round_double(weight))
    )


def fill_missing_vectors(
    ids: DataFrame, factors: DataFrame, key: str, dims: int
) -> DataFrame:
    """Left join `ids` to `factors`, filling missing vectors with zeros."""
    return (
        ids.select(key)
        .join(factors, key, "left")
        .withColumn("vec", coalesce("vec", zeros(dims)))
    )


def weighted_sums(
    cells: DataFrame,
    factors: DataFrame,
    *,
    on: str,
    by: str,
    weight: str | None,
    dims: int | None = None,
) -> DataFrame:
    """Multiply a sparse matrix by factors: join on `on`, group by `by` and sum the vectors scaled by `weight`."""
    dims = get_vector_size(factors) if dims is None else dims
    weighted_sum = vector_sum("vec", dims, weight).cast("array<double>")
    return (
        join_by_key(cells, factors.select(on, "vec"), on)
        .groupBy(by)
        .agg(weighted_sum.alias("vec"))
    )


def column_means(factors: DataFrame) -> np.ndarray:
    """Compute the mean weight of each topic."""
    means = explode_topics(factors.select("vec")).groupBy("topic").agg(avg("weight"))
    return np.array([mean for _, mean in sorted(means.collect())])


def prepare_prior(factors: DataFrame, dims: int | None = None) -> DataFrame:
    """Keep the first `dims` topics, mean-centre each one and L2-normalize every row."""
    truncated = truncate_topics(factors, dims)
    return truncated.withColumn(
        "vec", subtract_vectors("vec", array_literal(column_means(truncated)))
    ).withColumn("vec", unit("vec"))


def scale_topics(factors: DataFrame, scales: Sequence[float] | np.ndarray) -> DataFrame:
    """Multiply each topic by the corresponding entry of `scales`."""
    return factors.withColumn(
        "vec",
        zip_with("vec", array_literal(scales), lambda weight, scale: weight * scale),
    )


def normalize_columns(factors: DataFrame) -> DataFrame:
    """Scale each topic to unit L2 norm so that topics are weighted equally. An all-zero topic stays zero."""
    sum_squares = (
        explode_topics(factors.select("vec"))
        .groupBy("topic")
        .agg(F.sum(col("weight") * col("weight")))
    )
    return scale_topics(
        factors,
        [
            1 / np.sqrt(total) if total else 0.0
            for _, total in sorted(sum_squares.collect())
        ],
    )


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `batch_fn` to each record batch and sum the resulting arrays, which have a small, fixed `shape`.

    Partial sums are split into chunks and merged in a shuffle, so the driver collects only one copy. Each task
    emits a full array, so large arrays are summed by one task per core, regardless of the input partition count.
    """

    def serialize_chunks(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for start, values in totals.items():
            yield pa.record_batch({"start": [start], "values": [values.tobytes()]})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        return serialize_chunks(
            {
                start: total[start : start + _VALUES_PER_CHUNK]
                for start in range(0, total.size, _VALUES_PER_CHUNK)
            }
        )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for chunk in batch.to_pylist():
                totals[chunk["start"]] = totals.get(
                    chunk["start"], 0.0
                ) + np.frombuffer(chunk["values"])
        return serialize_chunks(totals)

    spark = df.sparkSession
    schema = "start long, values binary"
    n_cores = spark.sparkContext.defaultParallelism
    tasks_per_core = max(1, _PARTIAL_SUM_VALUES // max(1, n_cores * math.prod(shape)))
    partial_sums = df.coalesce(
        min(n_cores * tasks_per_core, get_max_tasks(spark))
    ).mapInArrow(sum_partition, schema)
    merged = (
        partial_sums.repartition("start")
        .mapInArrow(merge_chunks, schema)
        .toArrow()
        .sort_by("start")
    )
    return (
        np.frombuffer(b"".join(merged["values"].to_pylist())).reshape(shape)
        if len(merged)
        else np.zeros(shape)
    )


def gram(factors: DataFrame, dims: int, origin: np.ndarray | float = 0.0) -> np.ndarray:
    """Compute the topic-by-topic Gram matrix after subtracting `origin` from every vector."""

    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        block = np.subtract(to_matrix(batch["vec"], dims), origin, dtype=np.float64)
        return block.T @ block

    return sum_over_batches(factors.select("vec"), compute_batch_gram, (dims, dims))


def column_scatter(factors: DataFrame) -> DataFrame:
    """Return the means and scatter (sum of centred products) for each ordered pair of topics."""
    means = column_means(factors)
    scatter = gram(factors, len(means), origin=means)
    return create_local_dataframe(
        factors.sparkSession,
        [
            (i, j, means[i], means[j], value)
            for (i, j), value in np.ndenumerate(scatter)
        ],
        "topic_i int, topic_j int, mean_i double, mean_j double, scatter double",
    )
