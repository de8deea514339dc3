"""Table-backed `kneser_ney` models, for n-gram sets too large to fit in a task's memory.

Spark fits the models on all n-grams, and n-grams are scored by joining them to their weights. Surprisals
of the most frequent n-grams are precomputed and cached in memory, so only the rarer ones are shuffled.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
)

from thawline.functions.arrow import to_matrix, to_vectors
from thawline.llm.kneser_ney import ORDER, SYMBOL_BITS
from thawline.operators.joins import join_by_key
from thawline.sources.scratch import materialize
from thawline.sources.tables import create_local_dataframe

_WEIGHT_BATCH_SIZE = 1 << 22


class StoredModels(NamedTuple):
    """Language `names`, model `weights`, and the sorted `common` n-grams with per-language surprisals in `bits`."""

    names: list[str]
    weights: DataFrame
    common: np.ndarray
    bits: np.ndarray

    @classmethod
    def fit(cls, counts: DataFrame, cache_size: int) -> "StoredModels":
        """Fit on a materialized table of distinct (`lang`, `gram`, `n`), caching about `cache_size` surprisals."""
        names = sorted(lang for (lang,) in counts.select("lang").distinct().collect())
        model_ids = create_local_dataframe(
            counts.sparkSession, list(enumerate(names)), "model int, lang string"
        )
        weights = materialize(
            _compute_weights(
                counts.join(broadcast(model_ids), "lang").select("model", "gram", "n")
            )
        )
        sorted_counts = (
            counts.groupBy("gram").agg(F.sum("n").alias("n")).orderBy(desc("n"), "gram")
        )
        top_ngrams = sorted_counts.limit(max(cache_size // len(names), 1))
        surprisals = (
            compute_surprisals(top_ngrams, weights, len(names))
            .toArrow()
            .sort_by("gram")
        )
        return cls(
            names,
            weights,
            surprisals["gram"].to_numpy(),
            to_matrix(surprisals["bits"], len(names)),
        )


def compute_surprisals(
    ngrams: DataFrame, weights: DataFrame, n_models: int
) -> DataFrame:
    """Compute each distinct `gram`'s surprisal (`bits`) under every model, matching `CharacterModel.surprisal`."""
    keys = [
        key
        for order in range(1, ORDER + 1)
        for key in (_ngram_suffix(order), _ngram_context(_ngram_suffix(order)))
    ]
    lookup_keys = (
        ngrams.select("gram")
        .distinct()
        .select("gram", posexplode(array(*keys)).alias("slot", "key"))
    )
    joined = join_by_key(lookup_keys, weights, ["slot", "key"], "left")
    ngram_weights = joined.groupBy("gram").agg(
        flatten(collect_list("weights")).alias("weights")
    )
    max_rows = max(_WEIGHT_BATCH_SIZE // (2 * ORDER * n_models), 1)

    def interpolate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, max_rows)
            for batch in batches
            for start in range(0, len(batch), max_rows)
        ):
            # Unseen n-grams have a discounted probability of 0, and unseen contexts have a backoff weight of 1.
            slots = np.zeros((2 * ORDER, len(chunk), n_models), np.float32)
            slots[1::2] = 1
            slot, model, weight = (
                field.to_numpy() for field in chunk["weights"].flatten().flatten()
            )
            slots[
                slot,
                np.arange(len(chunk)).repeat(
                    chunk["weights"].value_lengths().to_numpy()
                ),
                model,
            ] = weight
            probability = np.full((len(chunk), n_models), 2.0**-SYMBOL_BITS)
            for discounted_prob, backoff_weight in zip(slots[::2], slots[1::2]):
                probability = discounted_prob + backoff_weight * probability
            yield pa.record_batch(
                {"gram": chunk["gram"], "bits": to_vectors(-np.log2(probability))}
            )

    return ngram_weights.mapInArrow(interpolate, "gram long, bits array<double>")


def _compute_weights(counts: DataFrame) -> DataFrame:
    """Compute the weights for each (`slot`, `key`) in the models that observed it.

    Each n-gram order has two slots: discounted n-gram probabilities, then context backoff weights.
    """
    by_order = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        by_suffix = by_order[order + 1].groupBy(
            "model", _ngram_suffix(order).alias("gram")
        )
        by_order[order] = materialize(by_suffix.agg(count("*").alias("n")))
    ngrams = reduce(
        DataFrame.union,
        (df.withColumn("slot", lit(2 * order - 2)) for order, df in by_order.items()),
    )
    ngrams = ngrams.withColumn("context", _ngram_context(col("gram")))
    n = col("n")

    n1, n2 = count_if(n == 1), count_if(n == 2)
    discounts = ngrams.groupBy("model", "slot").agg(
        ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount")
    )
    contexts = ngrams.groupBy("model", "slot", "context").agg(
        F.sum(n).alias("total"), count("*").alias("followers")
    )
    contexts = materialize(contexts.join(broadcast(discounts), ["model", "slot"]))
    discount = col("discount")
    total = col("total")
    with_context = join_by_key(ngrams, contexts, ["model", "slot", "context"])
    discounted_probs = with_context.select(
        "slot", "gram", "model", (n - discount) / total
    )
    backoff_weights = contexts.select(
        col("slot") + 1, "context", "model", discount * col("followers") / total
    )
    by_key = (
        discounted_probs.union(backoff_weights)
        .toDF("slot", "key", "model", "weight")
        .groupBy("slot", "key")
    )
    return by_key.agg(
        collect_list(struct("slot", "model", col("weight").cast("float"))).alias(
            "weights"
        )
    )


def _ngram_suffix(order: int) -> Column:
    return (
        col("gram")
        if order == ORDER
        else col("gram").bitwiseAND((1 << SYMBOL_BITS * order) - 1)
    )


def _ngram_context(ngram: Column) -> Column:
    return shiftrightunsigned(ngram, SYMBOL_BITS)
