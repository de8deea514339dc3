"""Query tests on small tables with hand-computed expected values."""

import hashlib
import math
from datetime import datetime

import pytest

from tests import encyclopedia
from tests.support import assert_rows_equal
from thawline.queries.catalogue import discover_queries

CUTOFFS = (20, 50, 100, 200, 300)
EARLY = datetime(2023, 1, 1)
LATE = datetime(2023, 1, 2)

# Topic 0 increases with doc id and topic 1 decreases, so docs 1-20 and 26-45 are poles of both, and 21-25 of neither.
COLLINEAR_DOC_VECTORS = [(doc, [doc, -2 * doc]) for doc in range(1, 46)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a named query on them."""

    def run_query(name, **tables):
        for table, rows in tables.items():
            encyclopedia.write(tmp_path / f"{table}.parquet", table, rows)
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def log(*edits):
    """Build revision rows from (user, doc) or (user, doc, name) tuples."""
    return [
        (rev_id, doc, EARLY, user, *(name or [None]), None)
        for rev_id, (user, doc, *name) in enumerate(edits)
    ]


def replies(*entries):
    """Build reply rows from (user, question, rating) or (user, question, rating, time) tuples, in arrival order."""
    return [(reply_id, *reply, EARLY)[:5] for reply_id, reply in enumerate(entries)]


@pytest.fixture(scope="module")
def trial():
    """Return the input tables, test user and held-out docs for a 100-doc evaluation.

    The test user edited docs 61 to 100; nine training users edited docs 1 to 35. Topic 0 weights equal doc ids.
    """

    def sort_by_hash(prefix, ids):
        return sorted(
            ids,
            key=lambda entity_id: hashlib.md5(
                f"42:{prefix}:{entity_id}".encode()
            ).hexdigest(),
        )

    test_user, *train_users = sort_by_hash("split", range(1, 11))
    edits = [(test_user, doc) for doc in range(61, 101)] + [
        (user, doc) for user in train_users for doc in range(1, 36)
    ]
    tables = {
        "revisions": log(*edits),
        "doc_vectors": [(doc, [doc, 0]) for doc in range(1, 101)],
    }
    return tables, test_user, sort_by_hash(f"holdout:{test_user}", range(61, 101))[:20]


def test_answers_majority(run):
    edits = log(
        (7, 45),
        (7, 45),
        (7, 26),
        (7, 20),
        (8, 23),
        (9, 1),
        (9, 30),
        (0, 45),
        (None, 45),
    )
    expected = [
        (7, 0, 2, 1, 1),
        (7, 1, 1, 2, -1),
        (8, 0, 0, 0, 0),
        (8, 1, 0, 0, 0),
        (9, 0, 1, 1, 0),
        (9, 1, 1, 1, 0),
    ]
    assert_rows_equal(
        run("answers_majority", revisions=edits, doc_vectors=COLLINEAR_DOC_VECTORS),
        expected,
    )


def test_answer_profiles(run):
    # The centroids are (35.5, -71) and (10.5, -21). User 7 weights the first by 1 and the second by 1/3.
    reply_rows = replies(
        (7, 0, 3, LATE),
        (7, 0, -3),
        (7, 1, 2),
        (7, 1, 1),
        (8, 0, -2),
        (8, 0, 9),
        (9, 1, 0),
        (6, 0, None),
    )
    expected = [
        (7, 0, 39.0),
        (7, 1, -78.0),
        (8, 0, 7.0),
        (8, 1, -14.0),
        (9, 0, 0.0),
        (9, 1, 0.0),
    ]
    assert_rows_equal(
        run("answer_profiles", replies=reply_rows, doc_vectors=COLLINEAR_DOC_VECTORS),
        expected,
    )


def test_recommend_newcomers(run):
    # User 7's answers (1, 1/3) score doc d at d - 2d/3. User 8 has no preference, so ties are broken by doc id.
    reply_rows = replies((7, 0, 3), (7, 1, 1), (8, 0, 0), (9, 50, 3))
    titles = {25: "Kiln"}
    expected = [(7, 26 - doc, doc, titles.get(doc), doc / 3) for doc in range(21, 26)]
    expected += [(8, doc - 20, doc, titles.get(doc), 0.0) for doc in range(21, 26)]
    assert_rows_equal(
        run(
            "recommend_newcomers",
            replies=reply_rows,
            doc_vectors=COLLINEAR_DOC_VECTORS,
            articles=[(25, 0, ' "Kiln"')],
        ),
        expected,
    )


def test_recommend_from_profiles(run, trial):
    # The profile is the centroid of docs 81 to 100, (90.5, 0). Seen docs are excluded but still count toward ranks.
    tables, user, held_out = trial
    expected = [
        (user, 101 - doc, doc, 90.5 * doc, doc > 60)
        for doc in (*range(1, 61), *held_out)
    ]
    assert_rows_equal(run("recommend_from_profiles", **tables), expected)


def test_question_count_sweep(run, trial):
    # The first topic's projection exceeds all bucket boundaries, so its answer is 1 and docs rank by descending id.
    tables, _, held_out = trial
    expected = [
        (n, k, sum(doc > 100 - k for doc in held_out), 1)
        for n in (5, 10, 20, 50)
        for k in CUTOFFS
    ]
    assert_rows_equal(run("question_count_sweep", **tables), expected)


def test_compare_recommenders(run, trial):
    # Of the 80 unseen docs, the questionnaire ranks the held-out ones first and popularity ranks them last.
    expected = [
        (k, 20, 0, 1, 0, 0) if k <= 60 else (k, 20, 20, 0, 1, 0) for k in CUTOFFS
    ]
    assert_rows_equal(run("compare_recommenders", **trial[0]), expected)


def test_recommendation_coverage(run, trial):
    tables, _, held_out = trial
    n_docs_by_cutoff = {
        20: sum(doc > 80 for doc in held_out),
        50: 30,
        100: 80,
        200: 80,
        300: 80,
    }
    assert_rows_equal(
        run("recommendation_coverage", **tables),
        [(k, n, n / 100, 1) for k, n in n_docs_by_cutoff.items()],
    )


def test_column_scatter(run):
    # After mean-centring, the columns are (-2, -1, 3) and (-1, 3, -2).
    result_df = run(
        "column_scatter", doc_vectors=[(1, [0, 0]), (2, [1, 4]), (3, [5, -1])]
    )
    assert_rows_equal(
        result_df,
        [(0, 0, 2, 2, 14), (0, 1, 2, 1, -7), (1, 0, 1, 2, -7), (1, 1, 1, 1, 14)],
    )


def test_count_vectorize(run):
    result_df = run(
        "count_vectorize",
        documents=[(1, "Zoo, zoo2Été"), (2, "a ZOO"), (3, "42"), (4, None)],
    )
    assert_rows_equal(
        result_df,
        [(1, "zoo", 1, 2), (1, "été", 2, 1), (2, "a", 0, 1), (2, "zoo", 1, 1)],
    )


def test_activity_summary(run):
    edits = log(
        *[(7, 1)] * 4, (7, 2), (7, 3), (8, 1), (8, 1), (8, 2), (0, 1), (None, 4)
    )
    assert_rows_equal(
        run(
            "activity_summary",
            revisions=edits,
            term_counts=[(1, 5, 10), (1, 5, 20), (2, 5, 10), (4, 5, 99)],
        ),
        [
            ("doc_edits", 3, 3, 2, 5.2, 6),
            ("doc_editors", 3, 5 / 3, 2, 2, 2),
            ("doc_words", 2, 20, 20, 28, 30),
            ("user_edits", 2, 4.5, 4.5, 5.7, 6),
            ("user_docs", 2, 2.5, 2.5, 2.9, 3),
        ],
    )


def test_activity_cap_sweep(run):
    edits = (
        [(7, doc) for doc in range(101)]
        + [(0, doc) for doc in range(100)]
        + [(0, 0), (8, 500, "Bot"), (None, 1)]
    )
    result_df = run("activity_cap_sweep", revisions=log(*edits), bot_names=[(" Bot",)])
    assert_rows_equal(
        result_df,
        [
            (100, 1, 101, 1, 101, 100),
            *((cap, 0, 0, 2, 202, 101) for cap in (1_000, 10_000, 200_000)),
        ],
    )


def test_audit_inputs(run):
    edits = log(
        (None, 9),
        (7, 1, "Ada"),
        (7, 1, "ada"),
        (8, 1, "Bo"),
        (8, 8),
        (0, 1, "here"),
        (0, 1, "there"),
    )
    result_df = run(
        "audit_inputs",
        revisions=edits + edits[:1],
        articles=[(1, 0, "Kiln"), (2, 0, "Glaze"), (3, 1, "Talk"), (4, 0, "Clay")],
        term_counts=[(1, 5, 1), (1, 5, 2), (1, 5, 2), (1, 6, 1), (2, 6, 1), (2, 7, 1)],
        vocabulary=[(5, 0, "fire")],
        doc_vectors=[(1, [0]), (3, [0]), (9, [0])],
        concept_terms=[(11, 5, 1), (12, 5, 1), (12, 6, 1), (13, 5, 1)],
        concept_docs=[(11, 1), (11, 2), (12, None), (14, 1), (14, 1), (14, None)],
    )
    expected = {
        "repeated_edits": 1,
        "hidden_user_edits": 2,
        "uncatalogued_edits": 3,
        "renamed_users": 1,
    }
    expected |= {
        "articles_without_terms": 1,
        "articles_without_vector": 2,
        "vectors_without_article": 1,
    }
    expected |= {
        "repeated_term_pairs": 1,
        "unknown_terms": 2,
        "unmapped_concepts": 2,
        "ambiguous_concepts": 1,
    }
    assert_rows_equal(result_df, list(expected.items()))


def test_topic_keywords(run):
    # With 30 docs, only terms with document frequency 2 are kept. Each occurs once per doc, so TF-IDF is ln 2 * ln 15.
    counts = [(doc, 1, 1) for doc in range(1, 31)] + [
        (1, 5, 1),
        (2, 5, 1),
        (3, 6, 1),
        (4, 6, 1),
        (5, 7, 1),
    ]
    vectors = [(1, [1.0]), (2, [2.0]), (3, [-1.0])]
    tf_idf = math.log(2) * math.log(15)
    known_term = (5, "fire", 3 * tf_idf)
    unknown_term = (6, None, -tf_idf)
    assert_rows_equal(
        run(
            "topic_keywords",
            term_counts=counts,
            doc_vectors=vectors,
            vocabulary=[(5, 0, "fire")],
        ),
        [
            (0, "top", 1, *known_term),
            (0, "top", 2, *unknown_term),
            (0, "bottom", 1, *unknown_term),
            (0, "bottom", 2, *known_term),
        ],
    )


def test_editor_entropy(run):
    result_df = run(
        "editor_entropy",
        revisions=log((7, 1), (7, 1), (7, 2), (7, 3), (8, 1), (8, 1), (0, 1)),
    )
    assert_rows_equal(result_df, [(7, 4, 3, 1.5), (8, 2, 1, 0)])


def test_question_reply_report(run):
    reply_rows = replies(
        (6, 0, -3),
        (6, 0, 2),
        (7, 0, 0),
        (8, 0, 1),
        (9, 0, None),
        (9, 1, None),
        (9, 50, 1),
    )
    result_df = run(
        "question_reply_report", replies=reply_rows, doc_vectors=COLLINEAR_DOC_VECTORS
    )
    assert_rows_equal(result_df, [(0, 4, 3, 1 / 3, 1, 1), (1, 1, 0, None, None, None)])


def test_reply_agreement(run):
    # Every edit projects positively onto topic 0 and negatively onto topic 1. User 9 has no edits.
    reply_rows = replies((6, 0, 3), (7, 0, -1), (8, 0, 0), (9, 0, 3), (6, 1, -2))
    result_df = run(
        "reply_agreement",
        replies=reply_rows,
        revisions=log((6, 1), (7, 2), (8, 3)),
        doc_vectors=COLLINEAR_DOC_VECTORS,
    )
    assert_rows_equal(result_df, [(0, 2, 0.5), (1, 1, 1)])


def test_evaluate_newcomers(run):
    # Docs 21 to 80 are candidates. The reply ranks them from 80 down; popularity ranks 50 first, then 21 upward.
    edits = log((7, 80), (7, 61), (7, 50), (7, 100), (7, 999), (8, 50), (0, 80))
    vectors = [(doc, [doc]) for doc in range(1, 101)]
    hits = {"questionnaire": (2, 3, 3, 3, 3), "edit_popularity": (1, 2, 3, 3, 3)}
    assert_rows_equal(
        run(
            "evaluate_newcomers",
            replies=replies((7, 0, 3), (9, 0, 1)),
            revisions=edits,
            doc_vectors=vectors,
        ),
        [
            (method, 7, k, 4, n, n / k, n / 4)
            for method, counts in hits.items()
            for k, n in zip(CUTOFFS, counts)
        ],
    )
