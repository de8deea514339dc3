"""Tests for ranking, exact-size sampling, quantiles and top-k selection."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import col, desc
from pytest import approx

from tests.support import collect_sorted_rows
from thawline.functions.hashing import digest
from thawline.functions.selection import best_per_row
from thawline.operators.ordering import (
    is_among_lowest_digests,
    dense_index,
    describe_distribution,
    global_rank,
)

CLOSE_SCORES = st.sampled_from([-np.inf, -1, 0, 1, 1 + 1e-12, 2])


def test_global_rank_is_contiguous_across_range_partitions(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked = global_rank(
        spark.range(3_000).withColumn("size", col("id") % 3),
        [desc("size"), "id"],
        "rank",
    )
    assert len(ranked.inputFiles()) == 8
    assert collect_sorted_rows(ranked, "rank", "id") == list(
        enumerate(sorted(range(3_000), key=lambda n: (-(n % 3), n)))
    )


def test_dense_index_orders_strings_by_code_point(table):
    words = ["b", "é", "B", "\U00010400", "￮", "b", ""]
    index = dense_index(table("word string", zip(words)), "word", "number")
    assert collect_sorted_rows(index, "number", "word") == list(
        enumerate(sorted(set(words)))
    )


@pytest.mark.parametrize("wanted", [0, 1, 1_234, 20_000, 30_000])
def test_selects_exactly_the_lowest_digests(spark, wanted):
    ids = spark.range(20_000)
    is_selected = is_among_lowest_digests(
        ids.union(ids), digest(42, "split", "id"), lambda n: wanted
    )
    expected_ids = sorted(
        range(20_000), key=lambda n: hashlib.md5(f"42:split:{n}".encode()).hexdigest()
    )[:wanted]
    assert collect_sorted_rows(ids.filter(is_selected)) == sorted(zip(expected_ids))


def test_quantiles_are_exact_for_ties_outliers_and_single_values(table):
    rng = np.random.default_rng(0)
    groups = {
        "spread": [*rng.normal(size=5_000) * 10.0 ** rng.integers(-9, 9, 5_000), 1e18],
        "hot": [0.0] * 3_000 + [-0.0] * 50 + list(rng.integers(-5, 5, 2_000) / 7),
        "pair": [1.0, 2.0],
        "single": [4.5],
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("pair", None),
        ("none", None),
    ]
    probabilities = [Fraction(i, 7) for i in range(8)]
    actual = describe_distribution(
        table("name string, value double", rows), "value", probabilities, by="name"
    )
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name].quantiles == approx(
            np.quantile(values, list(map(float, probabilities))), rel=1e-9, abs=0
        )
        assert actual[name][:3] == approx((len(values), np.mean(values), max(values)))


def test_quantiles_reject_non_finite_values(table):
    with pytest.raises(ValueError):
        describe_distribution(
            table("value double", [(1.0,), (float("nan"),)]), "value", [Fraction(1, 2)]
        )


@settings(deadline=None, database=None)
@given(
    arrays(
        float, array_shapes(min_dims=2, max_dims=2, max_side=30), elements=CLOSE_SCORES
    ),
    st.integers(1, 6),
    st.sampled_from([np.nan, 0.0, 1.0]),
)
def test_best_per_row_matches_full_sort(scores, k, min_score):
    ids = np.arange(scores.shape[1])[::-1]
    expected = []
    for row, values in enumerate(scores.round(9)):
        candidates = [
            column
            for column, value in enumerate(values)
            if value > -np.inf and not value < min_score
        ]
        top_k = sorted((-values[column], ids[column], column) for column in candidates)[
            :k
        ]
        expected += [(row, column, values[column]) for *_, column in top_k]
    assert (
        list(
            zip(
                *best_per_row(
                    scores, ids, k, floor=np.full(len(scores), min_score), decimals=9
                )
            )
        )
        == expected
    )


def test_best_per_row_breaks_many_ties_by_lowest_id():
    ids = np.random.default_rng(0).permutation(5_000)
    scores = np.vstack([np.zeros(5_000), np.where(ids == 77, 2, 1 + 1e-13 * (ids % 7))])
    _, columns, _ = best_per_row(scores, ids, 3, decimals=9)
    assert ids[columns].tolist() == [0, 1, 2, 77, 0, 1]
