"""Tests for the number of partial sums shuffled when aggregating an array."""

import numpy as np

from thawline.operators.factors import sum_over_batches


def test_large_array_has_one_partial_sum_per_core_regardless_of_partition_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    shape = (8, 600_000)
    n_partial_sums = spark.sparkContext.accumulator(0)

    def compute_partial_sum(batch):
        n_partial_sums.add(1)
        return np.full(shape, len(batch))

    total = sum_over_batches(
        spark.range(3 * n_cores, numPartitions=3 * n_cores), compute_partial_sum, shape
    )
    assert (total == 3 * n_cores).all() and n_partial_sums.value == n_cores
