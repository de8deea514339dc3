"""DuckDB reference SQL for the exact queries in `topics`."""

from thawline.queries.common_sql import WEIGHTS, FULL_CORPUS_TF_IDF

NORMALIZE_COLUMNS = f"""
WITH {WEIGHTS}
SELECT doc_id, topic, coalesce(weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY topic)), 0), 0) AS weight
FROM weights
"""

_CENTRED = f"""{WEIGHTS},
centred AS (SELECT doc_id, topic, avg(weight) OVER (PARTITION BY topic) AS mean, weight - mean AS gap FROM weights)"""

PREPARE_PRIOR = f"""
WITH {_CENTRED}
SELECT doc_id, topic, gap / (sqrt(sum(gap * gap) OVER (PARTITION BY doc_id)) + 1e-60) AS weight
FROM centred WHERE topic < 20
"""

COLUMN_SCATTER = f"""
WITH {_CENTRED}
SELECT i.topic AS topic_i, j.topic AS topic_j, round(any_value(i.mean), 12) AS mean_i,
       round(any_value(j.mean), 12) AS mean_j, round(sum(i.gap * j.gap), 12) AS scatter
FROM centred i JOIN centred j USING (doc_id) GROUP BY i.topic, j.topic
"""

TERM_SCATTER = f"""
WITH {FULL_CORPUS_TF_IDF},
entries AS (SELECT *, sum(score) OVER (PARTITION BY term_id) / n_docs AS mean FROM scores, corpus)
SELECT i.term_id AS term_i, j.term_id AS term_j, count(*) AS n_docs, any_value(i.mean) AS mean_i,
       any_value(j.mean) AS mean_j, sum(i.score * j.score) - any_value(i.n_docs * i.mean * j.mean) AS scatter
FROM entries i JOIN entries j ON i.doc_id = j.doc_id AND i.term_id <= j.term_id GROUP BY i.term_id, j.term_id
"""

ROW_GRAM = """
WITH counts AS (SELECT strftime(rev_ts, '%Y-%m') AS period, doc_id, count(*) AS edits FROM revisions GROUP BY ALL),
centred AS (
    SELECT period, doc_id, coalesce(edits, 0) - avg(coalesce(edits, 0)) OVER (PARTITION BY doc_id) AS gap
    FROM (SELECT DISTINCT period FROM counts) CROSS JOIN (SELECT DISTINCT doc_id FROM counts)
    LEFT JOIN counts USING (period, doc_id)
)
SELECT i.period AS month_i, j.period AS month_j, sum(i.gap * j.gap) AS gram
FROM centred i JOIN centred j USING (doc_id) GROUP BY ALL
"""
