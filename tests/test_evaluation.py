"""Tests for metrics and evaluation jobs."""

import csv

import numpy as np
import pytest
from pytest import approx

from tests.support import assert_rows_equal, collect_sorted_rows
from thawline.operators import metrics, recommenders
from thawline.operators.factors import FactorModel
from thawline.plans import evaluation
from thawline.plans.evaluation import EvaluationProtocol
from thawline.queries.common import build_embedded_cells, split_for_evaluation
from thawline.sources.artifacts import ArtifactStore
from thawline.sources.tables import Inputs

PAIRS_SCHEMA = "user_id long, doc_id long"


def test_seen_docs_count_toward_cutoff_and_can_exclude_user_from_metrics(
    table, tmp_path
):
    train = table("cells", [(9, doc, 20 - doc) for doc in range(10, 15)])
    test = table(
        "cells", [(1, doc, 100 + doc) for doc in (10, 11, 12, 14)] + [(2, 13, 1)]
    )
    holdout = table(PAIRS_SCHEMA, [(1, 11), (1, 14)])
    protocol = EvaluationProtocol(cutoffs=(1, 3, 9), holdout_size=2)
    user_metrics = evaluation.evaluate_edit_popularity(
        train, test, holdout, tmp_path, protocol=protocol
    )
    assert_rows_equal(user_metrics, [(1, 3, 1, 1 / 3, 0.5), (1, 9, 2, 2 / 9, 1.0)])
    [report_path] = (tmp_path / "report").glob("*.csv")
    rows = csv.DictReader(report_path.read_text().splitlines())
    assert [(row["k"], row["recall_mean"], row["recall_sd"]) for row in rows] == [
        ("3", "0.5", ""),
        ("9", "1.0", ""),
    ]


def test_view_popularity_reports_dropped_titles(spark, table, tmp_path):
    entries = ", ".join(
        f'{{"article": "{title}"}}'
        for title in ("Nowhere", "Twin", "A_b", "A_b", "a_b")
    )
    # The truncated second payload is synthetic.
    views = table(
        "page_views",
        [(1, None, f'{{"items": [{{"articles": [{entries}]}}]}}'), (2, None, "{")],
    )
    articles = table("articles", [(1, 0, '"A b"'), (2, 0, "Twin"), (3, 0, "Twin")])
    test = table("cells", [(7, 1, 1), (7, 3, 1)])
    holdout = table(PAIRS_SCHEMA, [(7, 1)])
    user_metrics = evaluation.evaluate_view_popularity(
        views,
        articles,
        test,
        test,
        holdout,
        tmp_path,
        protocol=EvaluationProtocol(cutoffs=(1,), holdout_size=1),
    )
    assert collect_sorted_rows(user_metrics) == [(7, 1, 1, 1.0, 1.0)]
    dropped_titles = ArtifactStore(spark, tmp_path).read_json(
        "dropped_titles", "view_rank int, dropped string"
    )
    assert collect_sorted_rows(dropped_titles) == [
        (1, "unknown_title"),
        (2, "not_in_matrix"),
        (4, "repeat"),
        (5, "unknown_title"),
    ]


def test_collaborative_fit_excludes_holdout_only_docs(table):
    train = table(
        "cells", [(2**40 + user, doc, 1) for user in range(3) for doc in (1, 2)]
    )
    test = table("cells", [(7, 1, 1), (7, 2**50, 99)])
    holdout = table(PAIRS_SCHEMA, [(7, 2**50)])
    ranking, _ = evaluation.collaborative_ranking(train, test, holdout)
    scores = dict(collect_sorted_rows(ranking, "doc_id", "score"))
    assert scores.keys() == {2, 2**50} and scores[2**50] == 0


def test_recommend_als_excludes_seen_docs_without_rank_gaps(table):
    docs = table("doc_vectors", [(1, [3.0]), (2, [2.0]), (3, [-1.0])])
    model = FactorModel(table("user_vectors", [(7, [1.0]), (8, [1.0])]), docs)
    ranking = recommenders.recommend_als(
        model, table(PAIRS_SCHEMA, [(7, 1)]), table("doc_id long", zip([1, 2, 3, 4, 4]))
    )
    assert collect_sorted_rows(ranking) == [
        (7, 1, 2, 2.0),
        (7, 2, 4, 0.0),
        (7, 3, 3, -1.0),
    ]


def test_short_questionnaire_outperforms_popularity_on_planted_communities(
    spark, built_inputs, tmp_path
):
    inputs = Inputs(spark, built_inputs)
    protocol = EvaluationProtocol(cutoffs=(100,))
    train, test, holdout = split_for_evaluation(build_embedded_cells(inputs))
    options = {"n_questions": 10, "levels": 5, "normalize": True, "protocol": protocol}
    questionnaire_metrics = evaluation.evaluate_questionnaire(
        test, holdout, inputs["doc_vectors"], tmp_path / "asked", **options
    )
    popularity_metrics = evaluation.evaluate_edit_popularity(
        train, test, holdout, tmp_path / "popular", protocol=protocol
    )
    assert (
        np.mean(collect_sorted_rows(questionnaire_metrics, "recall"))
        > 0.75
        > 2 * np.mean(collect_sorted_rows(popularity_metrics, "recall"))
    )


def test_random_baseline_truncates_sums_at_holdout_size(table):
    baseline = metrics.random_baseline(
        table("cells", [(1, 1, 1)]), n_docs=11, cutoffs=(1, 2, 3), holdout_size=2
    )
    assert_rows_equal(
        baseline.select("k", "n_candidates", "expected_hits"),
        [(1, 10, 0.2), (2, 10, 0.4), (3, 10, 0.576)],
    )


def test_multi_block_bootstrap_matches_standard_error(spark):
    n = 250_000
    df = spark.range(n).selectExpr("IF(id % 3 = 0, 0, id % 997) AS value")
    stats = metrics.bootstrap_interval(df, "value").first()
    std_error = stats.sd / n**0.5
    assert stats.boot_mean == approx(
        stats.mean, abs=0.2 * std_error
    ) and stats.boot_sd == approx(std_error, rel=0.1)
    assert stats.ci_high - stats.ci_low == approx(2 * 1.96 * std_error, rel=0.15)


@pytest.mark.parametrize("cutoffs", [(), (0, 20)])
def test_rejects_invalid_cutoffs(cutoffs):
    with pytest.raises(ValueError):
        metrics.hits_at_k(None, cutoffs)
