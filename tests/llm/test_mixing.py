"""Test source mixing against hand-computed targets and optimality conditions."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id
from pytest import approx

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LABELLED_DOCS_SCHEMA,
    with_conflicting_columns,
    write_document_rows,
)
from tests.support import collect_sorted_rows
from thawline.llm import mixing, queries
from thawline.llm.documents import repeat_rows
from thawline.llm.mixing import mix, plan_mix, assign_cyclic_weights

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def docs(table):
    """Return a 24,000-word corpus with five sources, one of which holds half the words."""
    rng, rows = random.Random(0), []
    sources = (
        ("B", 300, 9),
        ("a", 12_000, 90),
        ("z", 6_000, 9),
        ("é", 3_700, 30),
        (None, 2_000, 30),
    )
    for source, remaining_words, max_size in sources:
        while remaining_words:
            remaining_words -= (size := min(rng.randint(1, max_size), remaining_words))
            rows.append(
                (
                    len(rows),
                    "\tword" * size,
                    "en" if rng.random() < 20 / max_size else "fr",
                    source,
                )
            )
    return with_conflicting_columns(
        table(
            LABELLED_DOCS_SCHEMA, [*rows, (-1, None, None, "a"), (-2, " ", None, "z")]
        )
    )


@pytest.fixture(scope="module")
def planned(docs):
    return plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1))).collect()


def test_redistributes_excess_until_no_source_exceeds_its_cap(planned):
    # B is capped at 900 first. Redistributing its excess raises é to 11,550, over its cap. The remaining 12,000 split 2 : 1 : 2.
    targets = {"B": 900, "a": 4_800, "z": 2_400, "é": 11_100, None: 4_800}
    assert {row.source: row.target for row in planned} == approx(targets)


def test_rates_meet_targets_with_rounding_error_within_half_a_document(planned):
    rows_by_source = defaultdict(list)
    for row in planned:
        rows_by_source[row.source].append(row)
        assert (
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            and row.taken == row.copies * row.size
        )
    for rows in rows_by_source.values():
        assert sum(row.size for row in rows) == rows[0].source_size
        assert sum(row.size * row.rate for row in rows) == approx(
            rows[0].target, rel=1e-5
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 0.1
        )


def test_mix_matches_planned_copies_regardless_of_partitioning(docs, planned):
    mixed_df = mix(docs.repartition(3), assign_cyclic_weights(docs, (5, 2, 1)))
    assert mixed_df.columns[4:] == list(CONFLICTING_COLUMNS)
    assert Counter(
        doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id")
    ) == +Counter({row.doc_id: row.copies for row in planned})


def test_balances_covariate_with_same_exponential_tilt_across_sources(table):
    stratum_counts = {
        ("a", "en"): 80,
        ("a", "fr"): 20,
        ("b", "en"): 30,
        ("b", "fr"): 70,
        ("unlisted", "en"): 10,
    }
    rows = [
        (None, "word", lang, source)
        for (source, lang), n in stratum_counts.items()
        for _ in range(n)
    ]
    weights = table(WEIGHTS_SCHEMA, [("a", 3), ("b", 1), ("absent", 9)])
    is_english = col("lang") == "en"
    plan_df = plan_mix(
        table(LABELLED_DOCS_SCHEMA, rows),
        weights,
        covariates=[is_english],
        slack=1e-7,
        max_copies=5,
    )
    a_en, a_fr, b_en, b_fr, unlisted = (
        rate for _, rate in sorted(set(collect_sorted_rows(plan_df, "source", "rate")))
    )
    assert np.dot([a_en, a_fr], [80, 20]) == approx(157.5) and np.dot(
        [b_en, b_fr], [30, 70]
    ) == approx(52.5)
    assert (
        80 * a_en + 30 * b_en == approx(120, rel=1e-4)
        and a_en / a_fr == approx(b_en / b_fr)
        and unlisted == 0
    )


def bisect(increasing_fn, low, high):
    for _ in range(60):
        low, high = (
            (middle, high)
            if increasing_fn(middle := (low + high) / 2) < 0
            else (low, middle)
        )
    return low


def reference_mix(sizes, sources, weights):
    """Compute targets and sampling rates by bisecting on the target scale, the slope and each source's intercept."""
    caps = 3 * np.bincount(sources, sizes)
    scale = bisect(
        lambda scale: np.minimum(scale * weights, caps).sum() - sizes.sum(),
        0,
        sizes.sum(),
    )
    targets, size_buckets = np.minimum(scale * weights, caps), np.floor(
        np.log2(sizes + 1)
    )
    size_buckets -= np.average(size_buckets, weights=sizes)

    def solve_rates(slope):
        def compute_rates(intercepts):
            return np.minimum(3, np.exp(intercepts + slope * size_buckets))

        def solve_intercept(source):
            return bisect(
                lambda intercept: compute_rates(intercept)
                @ (sizes * (sources == source))
                - targets[source],
                -40,
                40,
            )

        return compute_rates(
            np.array([*map(solve_intercept, range(len(targets)))])[sources]
        )

    slope = bisect(
        lambda slope: solve_rates(slope) @ (sizes * size_buckets)
        + 0.1 * sizes.sum() * slope,
        -2,
        2,
    )
    return targets[sources], solve_rates(slope)


def test_query_matches_reference_including_very_long_text(spark, tmp_path):
    sources = np.arange(401) % 4
    sizes = np.append(
        np.random.default_rng(0).integers(1, [900, 300, 3_000, 20] * 100), 100_000
    )
    rows = [
        (doc_id, "w " * size, None, ("B", "a", "é", None)[doc_id % 4])
        for doc_id, size in enumerate(sizes)
    ]
    actual = collect_sorted_rows(
        queries.source_mix(spark, write_document_rows(tmp_path, rows)),
        "doc_id",
        "size",
        "target",
        "rate",
        "taken",
    )
    _, actual_sizes, targets, rates, sampled_words = np.array(actual).T
    assert (
        actual_sizes.tolist() == sizes.tolist()
        and (np.abs(sampled_words - rates * sizes) <= sizes).all()
    )
    assert np.array([targets, rates]) == approx(
        np.array(reference_mix(sizes, sources, np.array([5, 2, 1, 5]))), rel=1e-4
    )


def test_raises_when_solver_does_not_converge(docs, monkeypatch):
    monkeypatch.setattr(mixing, "_MAX_NEWTON_STEPS", 0)
    with pytest.raises(ArithmeticError, match="misses a constraint"):
        plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))


def test_empty_input_returns_no_rows(table):
    assert (
        collect_sorted_rows(
            plan_mix(table(LABELLED_DOCS_SCHEMA, []), table(WEIGHTS_SCHEMA, [("a", 1)]))
        )
        == []
    )


def test_short_documents_fill_budget_when_long_document_does_not_fit(table):
    rows = [
        (doc_id, "word " * size, None, "a")
        for doc_id, size in enumerate([1_000] * 5 + [10] * 300)
    ]
    plan_df = plan_mix(
        table(LABELLED_DOCS_SCHEMA, rows),
        table(WEIGHTS_SCHEMA, [("a", 1)]),
        budget=0.3,
        covariates=[],
    )
    assert (
        sum(sampled_words for (sampled_words,) in collect_sorted_rows(plan_df, "taken"))
        == 2_400
    )


def test_source_with_only_duplicate_rows_meets_target(table):
    rows = (
        [(1, "one two", "en", "a")] * 3_000
        + [(None, "three", None, "b")] * 2_000
        + [(2, "four", "en", "c")] * 2
    )
    docs = with_conflicting_columns(table(LABELLED_DOCS_SCHEMA, rows))
    weights = [("a", 2_600), ("b", 5_398), ("c", 4)]
    mixed_df = mix(docs, table(WEIGHTS_SCHEMA, weights), covariates=[])
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "source")) == {
        (1, "a"): 1_300,
        (None, "b"): 5_398,
        (2, "c"): 4,
    }


def test_repeat_rows_distributes_copies_across_partitions(table):
    repeated_df = repeat_rows(
        table("name string, n long", [("hot", 20_000), ("once", 1), ("never", 0)]), "n"
    )
    rows = collect_sorted_rows(
        repeated_df.select("name", "repeat", spark_partition_id())
    )
    assert [row[:2] for row in rows] == [
        *(("hot", n + 1) for n in range(20_000)),
        ("once", 1),
    ]
    assert max(Counter(row[2] for row in rows).values()) < 4_000


def test_corpus_without_words_has_zero_target_and_sample_size(table):
    docs = table(LABELLED_DOCS_SCHEMA, [(1, None, None, None), (2, "", None, "a")])
    assert collect_sorted_rows(
        plan_mix(docs, assign_cyclic_weights(docs, [1])), "doc_id", "target", "taken"
    ) == [(1, 0, 0), (2, 0, 0)]


@pytest.mark.parametrize(
    "settings", [{"max_copies": 1.5}, {"budget": -1}, {"slack": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        plan_mix(None, None, **settings)
