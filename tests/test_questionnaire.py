"""Tests for questions, answers and the published serving artifacts."""

import json

import numpy as np
import pytest
from pytest import approx

from tests.support import assert_rows_equal, collect_sorted_rows, collect_factor_matrix
from thawline.operators import answers, questions, similarity
from thawline.plans import questionnaire
from thawline.sources.artifacts import ArtifactStore
from thawline.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def catalogue(table):
    vectors = [
        (1, [4.0, 1.0, 0.0]),
        (2, [0.0, 2.0, 0.0]),
        (3, [-3.0, 2.0, 0.0]),
        (4, [0.0, 1.5, 9.0]),
    ]
    return table("doc_vectors", vectors), table(
        "articles", [(1, 0, ' "Kiln "K" 窯"'), (2, 0, None), (4, 0, "Glaze")]
    )


def read_output_lines(directory):
    return [
        line
        for path in sorted(directory.glob("part-*"))
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def test_poles_break_ties_by_id_across_batches_and_tasks(table, spark_settings):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    weights = np.random.default_rng(0).integers(-2, 3, (200, 3)) * 1.0
    poles = questions.topic_poles(
        table("doc_vectors", list(enumerate(weights.tolist()))[::-1]).repartition(3),
        width=4,
    )
    expected = [
        (topic, side, rank, doc, weights[doc, topic])
        for topic in range(3)
        for side, sign in (("top", -1), ("bottom", 1))
        for rank, doc in enumerate(
            np.argsort(sign * weights[:, topic], kind="stable")[:4], 1
        )
    ]
    assert_rows_equal(poles, expected)


def test_write_questionnaire_outputs_questions_listing_factors_and_avoid_lists(
    spark, catalogue, tmp_path
):
    result = questionnaire.write_questionnaire(
        *catalogue, tmp_path, n_questions=2, width=1, normalize=True
    )
    assert collect_sorted_rows(result) == [
        (0, [1], ['Kiln "K" 窯'], [3], [None]),
        (1, [2], [None], [1], ['Kiln "K" 窯']),
    ]
    published = {
        entry["topic"]: entry
        for entry in map(json.loads, read_output_lines(tmp_path / "questions"))
    }
    assert (published[0]["top"], published[0]["bottom"]) == (['Kiln "K" 窯'], [None])
    first_question = [
        "Question 0",
        "  Top:",
        '    +4.000000  Kiln "K" 窯',
        "  Bottom:",
        "    -3.000000  [doc 3]",
        "",
    ]
    assert read_output_lines(tmp_path / "listing")[:7] == [
        *first_question,
        "Question 1",
    ]
    store = ArtifactStore(spark, tmp_path)
    assert collect_sorted_rows(store.read_json("avoid_ids", "doc_id long")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(store.read_json("avoid_titles", "title string")) == [
        ('Kiln "K" 窯',)
    ]
    assert np.linalg.norm(
        collect_factor_matrix(store.read("doc_factors", SCHEMAS["doc_vectors"]))[1],
        axis=0,
    ) == approx([1, 1])


def test_write_questionnaire_rejects_zero_questions(catalogue, tmp_path):
    with pytest.raises(ValueError):
        questionnaire.write_questionnaire(*catalogue, tmp_path, n_questions=0)


def test_read_serving_bundle_rejects_incomplete_bundle(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        questionnaire.read_serving_bundle(spark, tmp_path)


def test_cohesion_report_scores_leading_topics_in_reference_space(
    spark, table, catalogue, tmp_path
):
    reference_vectors = table(
        "doc_vectors", [(1, [1, 0, 7]), (2, [0, 1, 7]), (3, [1, 1, 7]), (4, [0, 0, 7])]
    )
    report = questionnaire.cohesion_report(
        catalogue[0], reference_vectors, tmp_path, n_topics=1, dims=2
    )
    score = 2**0.5 / 6
    assert_rows_equal(report, [(score, score, None, score, 0.0, score, score)])
    assert_rows_equal(
        ArtifactStore(spark, tmp_path).read(
            "topic_scores", "topic int, cohesion double"
        ),
        [(0, score)],
    )


def test_similarity_is_null_for_single_doc_and_at_most_one_for_duplicates(table):
    vectors = table("doc_vectors", [(doc, [0.1, 0.7, 0.3]) for doc in range(7)])
    members = table("cells", [(1, 0, 1)] + [(2, doc, 1) for doc in range(7)])
    single, duplicates = collect_sorted_rows(
        similarity.intra_set_similarity(members, vectors, "user_id")
    )
    assert (
        single == (1, 1, None)
        and duplicates == (2, 7, approx(1))
        and duplicates[2] <= 1
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [-1, -2 / 3, -1 / 3, 0, 1 / 3, 2 / 3, 1]),
        ({"levels": 2}, [-1, -1, -1, 0, 0, 1, 1]),
        ({"whole_steps": True}, [-1, -1, -1, 0, 0, 0, 1]),
    ],
)
def test_answer_levels(table, options, expected):
    projections = table("user_vectors", [(user, [float(user)]) for user in range(1, 8)])
    assert collect_factor_matrix(
        answers.compute_stratified_answers(projections, **options)
    )[1].ravel() == approx(expected)
