"""Check sampling, approximate and model-fitting queries against brute force, invariants and holdout accuracy."""

import importlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pytest import approx

from tests import dense
from tests.dense import Dense
from tests.support import assert_rows_equal, collect_sorted_rows, run_duckdb_query
from thawline.queries import common_sql as sql
from thawline.queries import deliveries_sql, matrices_sql, questions_sql
from thawline.queries.catalogue import QUERY_MODULES, discover_queries
from thawline.queries.recommendations_sql import (
    EDIT_RANKS,
    PER_USER_METRICS,
    POPULAR_RANKING,
    VIEW_RANKS,
)

CUTOFFS = [20, 50, 100, 200, 300]
CELLS_SQL = f"WITH {sql.CELLS} FROM cells"
EMBEDDED_CELLS_SQL = f"WITH {sql.EMBEDDED_CELLS} FROM cells"
TRIAL_SQL = (
    f"WITH {sql.CELLS}, {sql.HOLDOUT_SPLIT} SELECT user_id, doc_id, held_out FROM trial"
)


@pytest.fixture
def rows(request, spark, input_dir):
    """Run the query that the test is named after and return its sorted rows."""
    return collect_sorted_rows(
        discover_queries()[request.node.name.removeprefix("test_")](spark, input_dir)
    )


@pytest.fixture(scope="module")
def ask(input_dir):
    return lambda statement: run_duckdb_query(input_dir, statement)


@pytest.fixture(scope="module")
def tf_idf(ask):
    cells = ask(
        f"WITH {sql.FULL_CORPUS_TF_IDF} SELECT doc_id, term_id, score FROM scores"
    )
    return Dense.of(cells, rows=ask("SELECT DISTINCT doc_id FROM term_counts"))


@pytest.fixture(scope="module")
def embedded(ask, input_dir):
    """Return the edit matrix over all docs that have an embedding, along with those embeddings."""
    docs, vectors = dense.doc_vectors(input_dir)
    return Dense.of(ask(EMBEDDED_CELLS_SQL), columns=docs), vectors


def pivot_components(rows):
    """Pivot (id, component, weight, value) rows into an id-by-component weight matrix and per-component values."""
    values = dict((component, value) for _, component, _, value in rows)
    return Dense.of([row[:3] for row in rows]), np.array(
        [values[component] for component in sorted(values)]
    )


def singular_values(matrix):
    gram = matrix @ matrix.T if len(matrix) < matrix.shape[1] else matrix.T @ matrix
    return np.sqrt(np.linalg.eigvalsh(gram)[::-1][:20])


def assert_right_singular_vectors(vectors, values, matrix):
    expected = singular_values(matrix.values)
    assert vectors.rows.tolist() == matrix.columns.tolist()
    assert vectors.values.T @ vectors.values == approx(np.eye(20), abs=1e-6)
    assert values == approx(expected, rel=0.01)
    assert np.linalg.norm(matrix.values @ vectors.values, axis=0) == approx(
        expected, rel=0.01
    )


def extract_factors(rows, kind):
    ids, vectors = zip(*(row[1:] for row in rows if row[0] == kind))
    assert np.isfinite(vectors).all() and len(vectors[0]) == 50
    return list(ids), np.array(vectors)


def group_ranked_lists(rows):
    ranked_lists = defaultdict(list)
    for key, *entry in rows:
        ranked_lists[key].append(entry)
    return ranked_lists


def assert_bootstrap_stats_match(values, boot_mean, boot_sd, ci_low, ci_high):
    mean = np.mean(values)
    std_error = np.std(values) / math.sqrt(len(values))
    assert boot_mean == approx(mean, abs=0.2 * std_error)
    assert boot_sd == approx(std_error, rel=0.15)
    assert (ci_low, ci_high) == approx(
        (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.6 * std_error
    )


def test_every_query_has_reference_sql_or_a_test():
    for module in QUERY_MODULES:
        sql_module = importlib.import_module(f"{module.__name__}_sql")
        for name in discover_queries(module):
            assert (
                hasattr(sql_module, name.upper()) or f"test_{name}" in globals()
            ), name


def test_offline_experiment(rows, ask):
    ctes = f"WITH RECURSIVE {matrices_sql.STABLE_CELLS}, {sql.HOLDOUT_SPLIT}"
    totals_sql = "SELECT k, count(*), sum(hits)::BIGINT, avg(prec), avg(recall) FROM per_user GROUP BY k"
    metrics_by_method = group_ranked_lists(rows)
    for method, ranks_sql in ("edit", EDIT_RANKS), ("view", VIEW_RANKS):
        expected = ask(
            f"{ctes}, {ranks_sql}, {POPULAR_RANKING}, {PER_USER_METRICS} {totals_sql}"
        )
        assert_rows_equal(
            list(map(tuple, metrics_by_method[f"{method}_popularity"])), expected
        )
    [(n_docs,)] = ask(f"{ctes} SELECT count(DISTINCT doc_id) FROM cells")
    for method in "joint", "content", "collaborative":
        ks, n_users, hits, precision, recall = map(
            np.array, zip(*metrics_by_method[method])
        )
        assert ks.tolist() == CUTOFFS and (np.diff(hits) >= 0).all()
        assert precision == approx(hits / ks / n_users) and recall == approx(
            hits / 20 / n_users
        )
        assert recall[2] > 2 * 100 / n_docs, method


def test_log_to_questionnaire(rows, ask):
    pairs_sql = "SELECT doc_id, term_id, sum(n) AS n FROM term_counts SEMI JOIN cells USING (doc_id) GROUP BY ALL"
    ctes = f"""WITH RECURSIVE {matrices_sql.STABLE_CELLS}, pairs AS ({pairs_sql}),
        corpus AS (SELECT count(DISTINCT doc_id) AS n_docs FROM cells), {sql.TF_IDF}"""
    titles = dict(
        ask(f"{ctes} SELECT doc_id, title FROM titles SEMI JOIN cells USING (doc_id)")
    )
    doc_terms = Dense.of(
        ask(f"{ctes} SELECT doc_id, term_id, score FROM scores"), rows=list(titles)
    )
    poles = group_ranked_lists(((topic, side), *rest) for topic, side, *rest in rows)
    assert set(poles) == {
        (topic, side) for topic in range(19) for side in ("top", "bottom")
    }
    cohesions = []
    for (_, side), entries in poles.items():
        ranks, docs, doc_titles, weights = map(list, zip(*entries))
        assert (
            ranks == list(range(1, 21))
            and len(set(docs)) == 20
            and doc_titles == [titles[doc] for doc in docs]
        )
        assert weights == sorted(weights, reverse=side == "top")
        cohesions.append(
            dense.mean_cosine(doc_terms.values[np.searchsorted(doc_terms.rows, docs)])
        )
    assert np.mean(cohesions) > 1.5 * dense.mean_cosine(doc_terms.values)


def test_compare_topic_models(rows, ask):
    pairs_sql = "SELECT doc_id, term_id, sum(n) AS n FROM term_counts SEMI JOIN cells USING (doc_id) GROUP BY ALL"
    ctes = f"""WITH RECURSIVE {matrices_sql.STABLE_CELLS}, {sql.TEST_USERS}, pairs AS ({pairs_sql}),
        corpus AS (SELECT count(DISTINCT doc_id) AS n_docs FROM cells), {sql.TF_IDF}"""
    docs = ask(f"{ctes} SELECT DISTINCT doc_id FROM cells")
    doc_terms = Dense.of(
        ask(f"{ctes} SELECT doc_id, term_id, score FROM scores"), rows=docs
    )
    doc_users = Dense.of(
        ask(
            f"{ctes} SELECT doc_id, user_id, 1 FROM cells ANTI JOIN test_users USING (user_id)"
        ),
        docs,
    )
    models = group_ranked_lists(rows)
    assert list(models) == ["content", "edits", "joint"]
    for questions in models.values():
        topics, tops, bottoms, *actual = zip(*questions)
        assert topics == tuple(range(19)) and all(
            len(set(pole)) == 20 for pole in tops + bottoms
        )
        for space, cohesions in zip((doc_terms, doc_users), actual):
            expected = [
                dense.mean_cosine(space.values[np.searchsorted(space.rows, pole)])
                for pole in tops + bottoms
            ]
            assert cohesions == approx(np.reshape(expected, (2, 19)).mean(axis=0))
            assert np.mean(cohesions) > dense.mean_cosine(space.values)


def test_tune_joint_topics(rows):
    settings, *_, errors, cohesions, chosen = map(np.array, zip(*rows))
    assert (
        settings.tolist() == [0, 1, 2, 3]
        and len(set(errors)) == 4
        and chosen.sum() == 1
    )
    assert cohesions[chosen] == cohesions[errors <= 1.05 * errors.min()].max()


def test_fit_joint_topics(rows, embedded):
    edits, vectors = embedded
    prior = dense.normalize_rows(vectors - vectors.mean(axis=0))
    (users, p), (docs, q) = extract_factors(rows, "user"), extract_factors(rows, "doc")
    assert users == edits.rows.tolist() and docs == edits.columns.tolist()

    def compute_fit_metrics(p, q):
        return ((1 - (p @ q.T)[edits.values > 0]) ** 2).mean(), (
            dense.normalize_rows(q) * prior
        ).sum(axis=1).mean()

    assert compute_fit_metrics(p, q) == approx(
        compute_fit_metrics(*dense.joint_fit(edits.values, prior)), abs=0.005
    )


def test_fit_joint_topics_validated(rows, embedded, ask):
    edits, vectors = embedded
    prior = dense.normalize_rows(vectors - vectors.mean(axis=0))
    masked_cells = ask(f"WITH {sql.EMBEDDED_CELLS}, {sql.MASKED_CELLS} FROM masked")
    masked = Dense.of(masked_cells, edits.rows, edits.columns).values
    p, q = dense.joint_fit(edits.values - masked, prior)
    n_users = masked.any(axis=1).sum()
    error = (dense.confidence(masked) * (1 - p @ q.T) ** 2)[masked > 0].sum() / n_users
    poles = [
        pole for order in np.argsort(q, axis=0).T for pole in (order[:20], order[-20:])
    ]
    cohesion = sum(dense.mean_cosine(prior[pole]) for pole in poles) / 2
    assert rows == [
        (
            n_users,
            np.count_nonzero(masked),
            approx(error, rel=0.1),
            approx(cohesion, rel=0.1),
        )
    ]


def test_training_coverage(rows, embedded):
    edited = embedded[0].values > 0
    sample_prob = min(1, 18_000 / edited.sum())
    cell_counts = {
        "cell": np.ones(edited.sum()),
        "user": edited.sum(axis=1),
        "doc": edited.sum(axis=0),
    }
    assert [row[:2] for row in rows] == [
        (kind, n) for kind in sorted(cell_counts) for n in (1, *range(20, 501, 20))
    ]
    for kind, steps, n_total, n_sampled, fraction in rows:
        assert (
            n_total == np.count_nonzero(cell_counts[kind])
            and fraction == n_sampled / n_total
        )
        assert n_sampled == approx(
            (1 - (1 - sample_prob) ** (steps * cell_counts[kind])).sum(), rel=0.03
        )


def test_fit_implicit_factors(rows, ask):
    edits = Dense.of(ask(CELLS_SQL))
    (users, p), (docs, q) = extract_factors(rows, "user"), extract_factors(rows, "doc")
    assert users == edits.rows.tolist() and docs == edits.columns.tolist()
    auc_per_positive = [
        np.searchsorted(np.sort(scores[counts == 0]), scores[counts > 0])
        / (counts == 0).sum()
        for scores, counts in zip(p @ q.T, edits.values)
    ]
    assert np.concatenate(auc_per_positive).mean() > 0.85


def test_recommend_collaborative(rows, ask):
    held_out = {(user, doc): is_held_out for user, doc, is_held_out in ask(TRIAL_SQL)}
    all_docs = {doc for _, doc, _ in ask(CELLS_SQL)}
    recs_by_user = group_ranked_lists(rows)
    assert set(recs_by_user) == {user for user, _ in held_out}
    for user, entries in recs_by_user.items():
        ranks, docs, scores, hits = map(list, zip(*entries))
        unseen = {doc for doc in all_docs if held_out.get((user, doc), True)}
        assert ranks == list(range(1, min(300, len(unseen)) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(unseen.intersection(docs)) == len(docs) and hits == [
            (user, doc) in held_out for doc in docs
        ]
    assert sum(hit for _, pos, _, _, hit in rows if pos <= 50) / (
        20 * len(recs_by_user)
    ) > 3 * 50 / len(all_docs)


def test_evaluate_collaborative(rows, ask):
    ks, n_users, precision, _, recall, _ = map(np.array, zip(*rows))
    assert ks.tolist() == CUTOFFS and set(n_users) == {
        len({user for user, _, _ in ask(TRIAL_SQL)})
    }
    assert (np.diff(recall) >= 0).all() and precision * ks == approx(recall * 20)
    assert recall[1] > 3 * 50 / len({doc for _, doc, _ in ask(CELLS_SQL)})


def test_tune_collaborative(rows, ask):
    settings, _, _, recalls, chosen = map(np.array, zip(*rows))
    assert settings.tolist() == [0, 1, 2, 3] and recalls[chosen].tolist() == [
        recalls.max()
    ]
    assert recalls.max() > 2 * 100 / len({doc for _, doc, _ in ask(CELLS_SQL)})


def test_approx_recommendations(rows, embedded):
    edits, vectors = embedded
    recs_by_user, n_hits = group_ranked_lists(rows), 0
    assert list(recs_by_user) == edits.rows.tolist()
    for entries, counts in zip(recs_by_user.values(), edits.values):
        exact_scores = np.where(
            counts > 0, -np.inf, (counts @ vectors @ vectors.T).round(9)
        )
        ranks, docs, scores = map(list, zip(*entries))
        assert (
            ranks == list(range(1, 21))
            and len(set(docs)) == 20
            and scores == sorted(scores, reverse=True)
        )
        assert scores == approx(
            exact_scores[np.searchsorted(edits.columns, docs)], abs=2e-9
        )
        n_hits += (np.array(scores) >= np.sort(exact_scores)[-20] - 2e-9).sum()
    assert n_hits >= 0.93 * len(rows)


def test_content_svd(rows, tf_idf):
    weights, values = pivot_components(rows)
    expected = singular_values(tf_idf.values)[1:]
    assert (
        weights.rows.tolist() == tf_idf.rows.tolist()
        and weights.columns.tolist() == list(range(1, 20))
    )
    assert values == approx(expected, rel=0.01) and np.linalg.norm(
        weights.values, axis=0
    ) == approx(expected, rel=0.01)
    assert (weights.values / values).T @ (weights.values / values) == approx(
        np.eye(19), abs=0.01
    )
    assert not weights.values[~tf_idf.values.any(axis=1)].any()


def test_embed_delivered_docs(rows, tf_idf, ask):
    terms, docs = (
        Dense.of([row[1:] for row in rows if (row[0] == "term") == is_term])
        for is_term in (True, False)
    )
    assert (
        terms.rows.tolist() == tf_idf.columns.tolist()
        and docs.columns.tolist() == list(range(1, 20))
    )
    assert terms.values.T @ terms.values == approx(np.eye(19), abs=1e-6)
    assert np.linalg.norm(tf_idf.values @ terms.values, axis=0) == approx(
        singular_values(tf_idf.values)[1:], rel=0.01
    )

    term_counts = ask(
        f"""WITH {deliveries_sql.DELIVERED_WORDS} SELECT doc_id, term_id, sum(n)::BIGINT, kind FROM (
        SELECT *, IF(doc_id IN (SELECT doc_id FROM term_counts), 'rewritten', 'new') AS kind FROM delivered
        UNION ALL SELECT *, 'unchanged' FROM term_counts ANTI JOIN delivered USING (doc_id)) GROUP BY ALL"""
    )
    assert {row[:2] for row in rows if row[0] != "term"} == {
        (kind, doc) for doc, _, _, kind in term_counts
    }
    counts = Dense.of(
        [row[:3] for row in term_counts if row[1] in terms.rows], docs.rows, terms.rows
    ).values
    idf = np.log(len(tf_idf.rows) / np.count_nonzero(tf_idf.values, axis=0))
    assert docs.values == approx(np.log1p(counts) * idf @ terms.values, abs=1e-8)


def test_truncated_svd(rows, tf_idf):
    assert_right_singular_vectors(*pivot_components(rows), tf_idf)


def test_top_eigenvectors(rows, tf_idf):
    vectors, values = pivot_components(rows)
    centred = Dense(
        tf_idf.rows, tf_idf.columns, tf_idf.values - tf_idf.values.mean(axis=0)
    )
    assert_right_singular_vectors(vectors, np.sqrt(values), centred)


def test_edit_svd(rows, ask):
    panel_users_sql = "SELECT user_id FROM id_lists WHERE list_name = 'panel_users'"
    panel = Dense.of(ask(f"{CELLS_SQL} SEMI JOIN ({panel_users_sql}) USING (user_id)"))
    edited = panel.values > 0
    weighted = edited * np.log(len(edited) / (1 + edited.sum(axis=0)))
    assert_right_singular_vectors(
        *pivot_components(rows), Dense(panel.rows, panel.columns, weighted)
    )


def test_project_rows(rows, ask):
    edits = Dense.of(ask(CELLS_SQL))
    embeddings = Dense.of(rows)
    sigma = singular_values(np.sign(edits.values))[1:]
    assert embeddings.rows.tolist() == edits.rows.tolist()
    assert (embeddings.values / sigma).T @ (embeddings.values / sigma) == approx(
        np.eye(19), abs=0.02
    )


def test_lift_eigenvectors(rows, ask):
    counts = Dense.of(
        ask(
            "SELECT year(rev_ts) * 12 + month(rev_ts), doc_id, count(*) FROM revisions GROUP BY ALL"
        )
    )
    centred = counts.values - counts.values.mean(axis=0)
    axes, sigma, _ = np.linalg.svd(centred, full_matrices=False)
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[:3]]
    )
    loadings, values = pivot_components(rows)
    assert loadings.rows.tolist() == counts.columns.tolist() and values == approx(
        sigma[:3] ** 2
    )
    assert loadings.values == approx((axes @ centred).T, abs=1e-8)


def test_approx_activity(rows, ask):
    source_sql = "FROM revisions WHERE user_id IS NOT NULL GROUP BY ALL"
    exact = ask(
        f"SELECT 'doc', doc_id, count(*), count(DISTINCT user_id) {source_sql} ORDER BY ALL"
    )
    exact += ask(
        f"SELECT 'user', user_id, count(*), count(DISTINCT doc_id) {source_sql} ORDER BY ALL"
    )
    assert rows == [
        (kind, key, edits, approx(n_distinct, rel=0.05, abs=2))
        for kind, key, edits, n_distinct in exact
    ]


def test_approx_answer_cuts(rows, ask):
    projections = np.array(
        [projection for _, _, projection, _ in ask(questions_sql.ANSWERS_PROJECTION)]
    )
    tolerance = 0.001 + 1 / len(projections)
    assert [row[:2] for row in rows] == [
        (index, len(projections)) for index in range(1, 7)
    ]
    for index, _, quantile in rows:
        assert (
            (projections < quantile).mean() - tolerance
            <= index / 7
            <= (projections <= quantile).mean() + tolerance
        )


def test_holdout_with_negatives(rows, ask):
    positives = ask(
        f"""WITH {sql.CELLS}, {sql.HOLDOUT_SPLIT}
        SELECT user_id, 1, slot, doc_id FROM test_cells WHERE evaluated AND slot <= 20"""
    )
    assert_rows_equal([row for row in rows if row[1] == 1], positives)
    negatives = [(user, slot, doc) for user, label, slot, doc in rows if label == 0]
    edited = {row[:2] for row in ask(CELLS_SQL)}
    sampled = {(user, doc) for user, _, doc in negatives}
    assert [row[:2] for row in negatives] == sorted(
        (user, slot) for user, _, slot, _ in positives
    )
    assert len(sampled - edited) == len(negatives) and {doc for _, doc in sampled} <= {
        doc for _, doc in edited
    }


def test_init_user_factors(rows, ask):
    factors = Dense.of(rows)
    assert (
        factors.rows.tolist() == sorted({user for user, _, _ in ask(CELLS_SQL)})
        and factors.values.shape[1] == 50
    )
    assert np.linalg.norm(factors.values, axis=1) == approx(1, abs=1e-9)
    assert factors.values.mean(axis=0) == approx(
        0, abs=0.1 / math.sqrt(len(factors.rows))
    )
    assert factors.values.std(axis=0) == approx(math.sqrt(1 / 50), rel=0.25)
    assert len(np.unique(factors.values, axis=0)) == len(factors.rows)


def test_sample_training_cells(rows, ask):
    cells = {(user, doc): edits for user, doc, edits in ask(CELLS_SQL)}
    n_edited = min(18_000, len(cells))
    slots, sources, users, docs, edits, preferences, confidences = map(
        np.array, zip(*rows)
    )
    pairs = list(zip(users.tolist(), docs.tolist()))
    assert slots.tolist() == list(range(n_edited + 2_000))
    assert sources.tolist() == ["nonzero"] * n_edited + ["uniform"] * 2_000
    assert len(cells.keys() & pairs[:n_edited]) == n_edited and edits.tolist() == [
        cells.get(pair, 0) for pair in pairs
    ]
    assert (preferences == (edits > 0)).all() and confidences == approx(
        dense.confidence(edits)
    )
    for sample, population in zip((users, docs), np.array(list(cells)).T):
        median_id = np.median(np.unique(population))
        assert np.isin(sample, population).all()
        assert (sample[:n_edited] < median_id).mean() == approx(
            (population < median_id).mean(), abs=0.03
        )
        assert (sample[n_edited:] < median_id).mean() == approx(0.5, abs=0.05)


def test_cohesion_report(rows, input_dir):
    _, vectors = dense.doc_vectors(input_dir)
    scores = [
        np.mean(
            [
                dense.mean_cosine(vectors[np.argsort(sign * topic, kind="stable")[:20]])
                for sign in (1, -1)
            ]
        )
        for topic in vectors.T
    ]
    [row] = rows
    assert row[:3] == approx((sum(scores), np.mean(scores), np.std(scores, ddof=1)))
    assert_bootstrap_stats_match(scores, *row[3:])


def test_bootstrap_recall_interval(rows, ask):
    recalls = ask(
        f"""WITH {sql.CELLS}, {sql.HOLDOUT_SPLIT}, {EDIT_RANKS}
        SELECT avg((pop_rank <= 300)::INT) FROM trial JOIN popularity USING (doc_id) WHERE held_out GROUP BY user_id"""
    )
    [row] = rows
    assert row[:2] == approx((len(recalls), np.mean(recalls)))
    assert_bootstrap_stats_match(recalls, *row[2:])


def test_bootstrap_interval(rows, ask):
    edits = np.ravel(
        ask("SELECT count(*) FROM revisions WHERE user_id <> 0 GROUP BY user_id")
    )
    [row] = rows
    assert row[:4] == approx((len(edits), edits.sum(), edits.mean(), edits.std(ddof=1)))
    assert_bootstrap_stats_match(edits, *row[4:])
