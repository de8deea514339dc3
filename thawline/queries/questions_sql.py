"""DuckDB reference SQL for the queries in `questions` that have exact results."""

from thawline.queries.common_sql import (
    CELLS,
    EMBEDDED_CELLS,
    POLES,
    REPLY_ANSWERS,
    STRATIFIED_ANSWERS,
    TITLES,
    HOLDOUT_SPLIT,
    WEIGHTS,
    FULL_CORPUS_TF_IDF,
)

# Cosine similarity between `a.vec` and `b.vec`, or 0 if either is a zero vector.
_COSINE = """coalesce(list_dot_product(a.vec, b.vec)
    / nullif(sqrt(list_dot_product(a.vec, a.vec) * list_dot_product(b.vec, b.vec)), 0), 0)"""

TOPIC_POLES = f"""
WITH {POLES}, {TITLES}
SELECT topic, side, pole_rank, doc_id, weight, title FROM poles LEFT JOIN titles USING (doc_id)
"""

AVOID_LIST = f"""
SELECT doc_id, title, count(DISTINCT topic)::INT AS n_questions, min(topic) AS first_topic
FROM ({TOPIC_POLES}) GROUP BY ALL
"""

BUILD_QUESTIONNAIRE = f"""
SELECT topic,
       list(doc_id ORDER BY pole_rank) FILTER (side = 'top') AS top_ids,
       list(title ORDER BY pole_rank) FILTER (side = 'top') AS top_titles,
       list(doc_id ORDER BY pole_rank) FILTER (side = 'bottom') AS bottom_ids,
       list(title ORDER BY pole_rank) FILTER (side = 'bottom') AS bottom_titles
FROM ({TOPIC_POLES}) GROUP BY topic
"""

EXPORT_SERVING_BUNDLE = f"""
WITH {POLES}, {TITLES}
SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS doc_idx, title, vec[:20] AS vec,
       doc_id IN (SELECT doc_id FROM poles WHERE topic < 20) AS avoid
FROM doc_vectors LEFT JOIN titles USING (doc_id)
"""

TOPIC_KEYWORDS = f"""
WITH {WEIGHTS}, {FULL_CORPUS_TF_IDF},
projected AS (
    SELECT topic, term_id, round(coalesce(sum(score * weight), 0), 9) AS score
    FROM scores CROSS JOIN (SELECT DISTINCT topic FROM weights) LEFT JOIN weights USING (doc_id, topic) GROUP BY ALL
)
SELECT topic, side, row_number() OVER (PARTITION BY topic, side ORDER BY direction * score, term_id)::INT AS term_rank,
       term_id, term, score
FROM projected LEFT JOIN vocabulary USING (term_id), (VALUES ('top', -1), ('bottom', 1)) sides(side, direction)
QUALIFY term_rank <= 20
"""

TOPIC_COHESION = f"""
WITH {POLES},
members AS (SELECT topic, side, doc_id, vec[:20] AS vec FROM poles JOIN doc_vectors USING (doc_id)),
pairs AS (
    SELECT topic, a.side || '-' || b.side AS sides, a.doc_id < b.doc_id AS ordered, {_COSINE} AS cosine
    FROM members a JOIN members b USING (topic)
)
SELECT topic, avg(cosine) FILTER (sides = 'top-top' AND ordered) AS top_cohesion,
       avg(cosine) FILTER (sides = 'bottom-bottom' AND ordered) AS bottom_cohesion,
       (top_cohesion + bottom_cohesion) / 2 AS cohesion, avg(cosine) FILTER (sides = 'top-bottom') AS cross_similarity
FROM pairs GROUP BY topic
"""

INTRA_SET_SIMILARITY = f"""
WITH members AS (
    FROM (SELECT DISTINCT user_id, doc_id FROM revisions WHERE user_id IS NOT NULL) JOIN doc_vectors USING (doc_id)
)
SELECT user_id, count(DISTINCT a.doc_id) AS n_docs, round(avg({_COSINE}) FILTER (a.doc_id < b.doc_id), 12) AS similarity
FROM members a JOIN members b USING (user_id) WHERE a.doc_id <= b.doc_id GROUP BY user_id
"""

INTER_SET_SIMILARITY = f"""
WITH {EMBEDDED_CELLS}, {HOLDOUT_SPLIT},
members AS (FROM trial JOIN doc_vectors USING (doc_id))
SELECT user_id, count(DISTINCT a.doc_id) AS n_seen, avg({_COSINE}) AS similarity
FROM members a JOIN members b USING (user_id) WHERE NOT a.held_out AND b.held_out GROUP BY user_id
"""

_PROJECTIONS = f"""{CELLS}, {WEIGHTS},
projections AS (
    SELECT 0 AS pool, user_id, topic, round(sum(edits * weight), 9) AS projection
    FROM cells JOIN weights USING (doc_id) GROUP BY user_id, topic
)"""

ANSWERS_PROJECTION = f"""
WITH {_PROJECTIONS}
SELECT user_id, topic, projection, sign(projection)::INT AS answer_sign FROM projections
"""

ANSWERS_STRATIFIED = (
    f"WITH {_PROJECTIONS}, {STRATIFIED_ANSWERS} SELECT * EXCLUDE (pool) FROM answers"
)

ANSWERS_MAJORITY = f"""
WITH {CELLS}, {POLES}
SELECT user_id, topic, count(*) FILTER (side = 'top')::INT AS n_top, count(*) FILTER (side = 'bottom')::INT AS n_bottom,
       sign(n_top - n_bottom)::INT AS answer
FROM cells CROSS JOIN (SELECT DISTINCT topic FROM poles) LEFT JOIN poles USING (topic, doc_id) GROUP BY user_id, topic
"""

# Requires the `poles`, `weights` and `answers` (user_id, topic, answer) CTEs.
PROFILES = """
centroids AS (
    SELECT poles.topic, side, weights.topic AS dim, avg(weights.weight) AS centre
    FROM poles JOIN weights USING (doc_id) GROUP BY ALL
),
profiles AS (
    SELECT user_id, dim, sum(greatest(CASE side WHEN 'top' THEN answer ELSE -answer END, 0) * centre) AS affinity
    FROM answers JOIN centroids USING (topic) GROUP BY ALL
)"""

ANSWER_PROFILES = f"""
WITH {POLES}, {REPLY_ANSWERS}, {PROFILES}
SELECT user_id, dim, round(affinity, 9) AS weight FROM profiles
"""

QUESTION_REPLY_REPORT = f"""
WITH {REPLY_ANSWERS}
SELECT topic AS question, count(*) AS n_reached, count(answer) AS n_answered, avg((answer = 0)::INT) AS neutral_share,
       avg(round(3 * answer)) AS rating_mean, stddev_samp(round(3 * answer)) AS rating_sd
FROM (SELECT DISTINCT user_id, question AS topic FROM replies WHERE question BETWEEN 0 AND 49)
LEFT JOIN answers USING (user_id, topic) GROUP BY topic
"""

REPLY_AGREEMENT = f"""
WITH {REPLY_ANSWERS}, {_PROJECTIONS}
SELECT topic AS question, count(*) AS n_users, avg((sign(answer) = sign(projection))::INT) AS agreement
FROM answers JOIN projections USING (user_id, topic) WHERE answer <> 0 AND projection <> 0 GROUP BY topic
"""
