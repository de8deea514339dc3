"""DuckDB reference SQL for the queries in `recommendations` that have exact results."""

from thawline.queries.common_sql import (
    CELLS,
    EMBEDDED_CELLS,
    POLES,
    REPLY_ANSWERS,
    STRATIFIED_ANSWERS,
    TEST_USERS,
    TITLES,
    HOLDOUT_SPLIT,
    WEIGHTS,
)
from thawline.queries.deliveries_sql import READ_PAGE_VIEWS
from thawline.queries.questions_sql import PROFILES

_CUTOFFS = "(VALUES (20), (50), (100), (200), (300)) cutoffs(k)"

# Requires the `trial` and `ranking` (user_id, pos, doc_id, ...) CTEs.
_LABELLED = """
labelled AS (
    SELECT ranking.*, held_out IS NOT NULL AS hit FROM ranking LEFT JOIN trial USING (user_id, doc_id)
    WHERE held_out IS NOT false
)"""

PER_USER_METRICS = f"""{_LABELLED},
per_user AS (
    SELECT user_id, k, count(*) FILTER (hit) AS hits, hits / k AS prec, hits / 20 AS recall
    FROM labelled JOIN {_CUTOFFS} ON pos <= k GROUP BY user_id, k
)"""

SUMMARY = """
SELECT k, count(*) AS n_users, avg(prec) AS prec_mean, stddev_samp(prec) AS prec_sd,
       avg(recall) AS recall_mean, stddev_samp(recall) AS recall_sd
FROM per_user GROUP BY k"""

EDIT_RANKS = """
popularity AS (
    SELECT doc_id, train_edits, row_number() OVER (ORDER BY train_edits DESC, doc_id) AS pop_rank
    FROM (SELECT doc_id, sum(CASE WHEN user_id IN (FROM test_users) THEN 0 ELSE edits END)::BIGINT AS train_edits
          FROM cells GROUP BY doc_id)
)"""

# Requires the `titles` and `cells` CTEs.
VIEW_RANKS = f"""
viewed AS ({READ_PAGE_VIEWS}),
resolved AS (
    SELECT snapshot_id, row_number() OVER (PARTITION BY snapshot_id ORDER BY min(view_rank))::INT AS pop_rank,
           doc_id, min(view_rank) AS view_rank
    FROM viewed JOIN (SELECT title, min(doc_id) AS doc_id FROM titles GROUP BY title) USING (title)
    WHERE doc_id IN (SELECT doc_id FROM cells) GROUP BY snapshot_id, doc_id
),
popularity AS (FROM resolved WHERE snapshot_id = (SELECT max(snapshot_id) FROM viewed))"""

POPULAR_RANKING = """
ranking AS (
    SELECT user_id, pop_rank::INT AS pos, doc_id FROM (SELECT DISTINCT user_id FROM trial), popularity
    WHERE pop_rank <= 300
)"""

# Requires the `tastes` (user_id, taste) CTE, with one preference vector per user.
_SCORED_RANKING = """
ranking AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, doc_id)::INT AS pos, doc_id, score
    FROM (SELECT user_id, doc_id, round(list_dot_product(taste, vec), 9) AS score FROM tastes, doc_vectors)
    QUALIFY pos <= 300
)"""

_TOPIC_SUMS = """
sums AS (SELECT user_id, topic, sum(edits * weight) AS total FROM seen JOIN weights USING (doc_id) GROUP BY ALL)"""

_CONTINUOUS_PREFERENCES = f"""{EMBEDDED_CELLS}, {HOLDOUT_SPLIT}, {WEIGHTS}, {_TOPIC_SUMS},
tastes AS (SELECT user_id, list(total ORDER BY topic) AS taste FROM sums GROUP BY user_id)"""

_STRATIFIED_PREFERENCES = f"""{EMBEDDED_CELLS}, {HOLDOUT_SPLIT}, {WEIGHTS}, {_TOPIC_SUMS},
projections AS (SELECT 0 AS pool, user_id, topic, round(total, 9) AS projection FROM sums), {STRATIFIED_ANSWERS},
tastes AS (SELECT user_id, list(answer ORDER BY topic) AS taste FROM answers GROUP BY user_id)"""

EDIT_POPULARITY = f"WITH {CELLS}, {TEST_USERS}, {EDIT_RANKS} FROM popularity"

VIEW_POPULARITY = f"WITH {CELLS}, {TITLES}, {VIEW_RANKS} FROM resolved"

RECOMMEND_POPULAR = f"WITH {CELLS}, {HOLDOUT_SPLIT}, {EDIT_RANKS}, {POPULAR_RANKING}, {_LABELLED} FROM labelled"

RECOMMEND_FROM_ANSWERS = (
    f"WITH {_STRATIFIED_PREFERENCES}, {_SCORED_RANKING}, {_LABELLED} FROM labelled"
)

RECOMMEND_FROM_PROFILES = f"""
WITH {EMBEDDED_CELLS}, {HOLDOUT_SPLIT}, {POLES}, {_TOPIC_SUMS},
answers AS (SELECT user_id, topic, sign(round(total, 9)) AS answer FROM sums), {PROFILES},
tastes AS (SELECT user_id, list(affinity ORDER BY dim) AS taste FROM profiles GROUP BY user_id),
{_SCORED_RANKING}, {_LABELLED}
FROM labelled
"""

REPLY_SCORES = f"""{POLES}, {REPLY_ANSWERS},
scores AS (
    SELECT user_id, doc_id, round(sum(answer * weight), 9) AS score FROM answers JOIN weights USING (topic) GROUP BY ALL
)"""

RECOMMEND_NEWCOMERS = f"""
WITH {REPLY_SCORES}, {TITLES}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, doc_id)::INT AS pos, doc_id, title, score
FROM scores ANTI JOIN poles USING (doc_id) LEFT JOIN titles USING (doc_id)
QUALIFY pos <= 20
"""

EVALUATE_NEWCOMERS = f"""
WITH {EMBEDDED_CELLS}, {REPLY_SCORES},
edited AS (FROM cells SEMI JOIN answers USING (user_id)),
popular AS (
    SELECT doc_id, row_number() OVER (ORDER BY coalesce(sum(edits), 0) DESC, doc_id) AS pos
    FROM doc_vectors ANTI JOIN poles USING (doc_id)
    LEFT JOIN (FROM cells ANTI JOIN answers USING (user_id)) USING (doc_id) GROUP BY doc_id
),
asked AS (
    SELECT user_id, doc_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, doc_id) AS pos
    FROM scores ANTI JOIN poles USING (doc_id)
),
placed AS (
    SELECT 'questionnaire' AS method, user_id, pos FROM edited LEFT JOIN asked USING (user_id, doc_id)
    UNION ALL SELECT 'edit_popularity', user_id, pos FROM edited LEFT JOIN popular USING (doc_id)
)
SELECT method, user_id, k, count(*) AS n_docs, count(*) FILTER (pos <= k) AS hits, hits / k AS prec,
       hits / n_docs AS recall
FROM placed, {_CUTOFFS} GROUP BY method, user_id, k
"""

EVALUATE_QUESTIONNAIRE = f"WITH {_STRATIFIED_PREFERENCES}, {_SCORED_RANKING}, {PER_USER_METRICS} FROM per_user"

EVALUATE_QUESTIONNAIRE_UNSTRATIFIED = (
    f"WITH {_CONTINUOUS_PREFERENCES}, {_SCORED_RANKING}, {PER_USER_METRICS} {SUMMARY}"
)

EVALUATE_EDIT_POPULARITY = f"WITH {CELLS}, {HOLDOUT_SPLIT}, {EDIT_RANKS}, {POPULAR_RANKING}, {PER_USER_METRICS} {SUMMARY}"

EVALUATE_VIEW_POPULARITY = f"WITH {CELLS}, {HOLDOUT_SPLIT}, {TITLES}, {VIEW_RANKS}, {POPULAR_RANKING}, {PER_USER_METRICS} FROM per_user"

CHANCE_BASELINE = f"""
WITH {CELLS}, {HOLDOUT_SPLIT},
chances AS (
    SELECT user_id, k, n_candidates, i,
           exp(lgamma(k + 1) - lgamma(i + 1) - lgamma(k - i + 1))
           * pow(20 / n_candidates, i) * pow(1 - 20 / n_candidates, k - i) AS p
    FROM (SELECT user_id, (SELECT count(DISTINCT doc_id) FROM cells) - count(*) AS n_candidates
          FROM seen GROUP BY user_id), {_CUTOFFS}, range(1, 21) successes(i)
)
SELECT user_id, k, n_candidates, sum(i * p) AS expected_hits,
       sqrt(greatest(sum(i * i * p) - expected_hits * expected_hits, 0)) AS sd_hits
FROM chances GROUP BY user_id, k, n_candidates
"""

QUESTION_COUNT_SWEEP = f"""
WITH {EMBEDDED_CELLS}, {HOLDOUT_SPLIT}, {WEIGHTS}, {_TOPIC_SUMS},
pools AS (FROM (VALUES (5), (10), (20), (50)) lengths(pool)),
projections AS (SELECT pool, user_id, topic, round(total, 9) AS projection FROM sums JOIN pools ON topic < pool),
{STRATIFIED_ANSWERS},
tastes AS (SELECT pool, user_id, list(answer ORDER BY topic) AS taste FROM answers GROUP BY pool, user_id),
ranking AS (
    SELECT pool, user_id, doc_id, row_number() OVER (
        PARTITION BY pool, user_id ORDER BY round(list_dot_product(taste, vec[:pool]), 9) DESC, doc_id) AS pos
    FROM tastes, doc_vectors
), {_LABELLED}
SELECT pools.pool AS n_questions, k, count(user_id) AS hits, count(DISTINCT user_id) AS users_hit
FROM pools CROSS JOIN {_CUTOFFS} LEFT JOIN labelled ON labelled.pool = pools.pool AND hit AND pos <= k GROUP BY ALL
"""

COMPARE_RECOMMENDERS = f"""
WITH {_CONTINUOUS_PREFERENCES}, {EDIT_RANKS},
places AS (
    SELECT user_id, held_out,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY round(list_dot_product(taste, vec), 9) DESC, doc_id) AS asked,
           row_number() OVER (PARTITION BY user_id ORDER BY coalesce(train_edits, 0) DESC, doc_id) AS popular
    FROM tastes CROSS JOIN doc_vectors LEFT JOIN popularity USING (doc_id) LEFT JOIN trial USING (user_id, doc_id)
    WHERE held_out IS NOT false
),
hits AS (
    SELECT user_id, k, count(*) FILTER (held_out AND asked <= k) AS ours,
           count(*) FILTER (held_out AND popular <= k) AS theirs
    FROM places, {_CUTOFFS} GROUP BY ALL
)
SELECT k, coalesce(sum(ours), 0)::BIGINT AS questionnaire_hits, coalesce(sum(theirs), 0)::BIGINT AS popularity_hits,
       count(*) FILTER (ours > theirs) AS wins, count(*) FILTER (ours = theirs) AS draws,
       count(*) FILTER (ours < theirs) AS losses
FROM {_CUTOFFS} LEFT JOIN hits USING (k) GROUP BY k
"""

RECOMMENDATION_COVERAGE = f"""
SELECT k, count(*) AS n_docs, n_docs / (SELECT count(*) FROM doc_vectors) AS doc_share, max(n_users) AS most_users
FROM (SELECT k, count(*) AS n_users FROM ({RECOMMEND_FROM_ANSWERS}) JOIN {_CUTOFFS} ON pos <= k GROUP BY k, doc_id)
GROUP BY k
"""
