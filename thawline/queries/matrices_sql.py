"""DuckDB reference SQL for the queries in `matrices`."""

from thawline.queries.common_sql import (
    CELLS,
    CLEAN_LOG,
    K_CORE,
    DISCARD_LISTS,
    EMBEDDED_CELLS,
    LENGTHS,
    MASKED_CELLS,
    TEST_USERS,
    TF_IDF,
    HOLDOUT_SPLIT,
    WEIGHTS,
)

_SPLIT = "CASE WHEN user_id IN (FROM test_users) THEN 'test' ELSE 'train' END AS split"

# Defines the `cells` CTE: the edit matrix after k-core filtering.
STABLE_CELLS = f"""{CLEAN_LOG}, {LENGTHS},
listed AS (
    SELECT user_id, doc_id, count(*) AS edits FROM revisions
    WHERE user_id IN (SELECT user_id FROM clean)
      AND doc_id IN (SELECT doc_id FROM clean JOIN lengths USING (doc_id) WHERE n_words >= 100)
    GROUP BY ALL
),
candidates AS (
    SELECT 20 AS user_min, 20 AS doc_min, * FROM listed QUALIFY count(*) OVER (PARTITION BY user_id) <= 200000
), {K_CORE},
cells AS (SELECT user_id, doc_id, edits FROM core WHERE user_id <> 0)"""

USER_DOC_MATRIX = (
    f"WITH RECURSIVE {STABLE_CELLS}, {TEST_USERS} SELECT *, {_SPLIT} FROM cells"
)

USER_DOC_MATRIX_ONE_PASS = f"""
WITH {CLEAN_LOG}, {DISCARD_LISTS},
wanted AS (FROM clean ANTI JOIN discard_docs USING (doc_id) ANTI JOIN discard_users USING (user_id)),
of_busy_docs AS (FROM wanted QUALIFY count(*) OVER (PARTITION BY doc_id) >= 20),
of_busy_users AS (FROM of_busy_docs QUALIFY count(*) OVER (PARTITION BY user_id) >= 20)
SELECT user_id, doc_id, count(*) AS edits FROM of_busy_users WHERE user_id <> 0 GROUP BY ALL
"""

SPLIT_USERS = f"""
WITH {CELLS}, {TEST_USERS}
SELECT user_id, {_SPLIT}, count(*) AS n_docs, sum(edits)::BIGINT AS edits FROM cells GROUP BY user_id
"""

HOLDOUT_POSITIVES = f"""
WITH {CELLS}, {HOLDOUT_SPLIT}
SELECT user_id, doc_id, edits, evaluated AND slot <= 20 AS held_out FROM test_cells
"""

VALIDATION_SPLIT = f"""
WITH {CELLS}, {MASKED_CELLS}
SELECT cells.*, masked.edits IS NOT NULL AS masked FROM cells LEFT JOIN masked USING (user_id, doc_id)
"""

ENCODE_MATRIX = f"""
WITH {EMBEDDED_CELLS}
SELECT dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx, doc_idx, user_id, doc_id, edits, 1 AS edited
FROM cells JOIN (SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS doc_idx FROM doc_vectors) USING (doc_id)
"""

MATRIX_STORE = f"""
WITH {CELLS}
SELECT doc_id, (SELECT count(DISTINCT user_id) FROM cells) AS n_cols,
       list(user_idx ORDER BY user_idx) AS indices, list(edits ORDER BY user_idx) AS counts
FROM (SELECT *, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx FROM cells) GROUP BY doc_id
"""

INVERSE_FREQUENCY_WEIGHT = f"""
WITH {CELLS}
SELECT *, edits * ln(count(DISTINCT user_id) OVER () / (1 + sum(edits) OVER (PARTITION BY doc_id))) AS weight FROM cells
"""

MATRIX_MULTIPLY = f"""
WITH {CELLS}
SELECT user_id, term_id, sum(edits * n)::BIGINT AS weight FROM cells JOIN term_counts USING (doc_id) GROUP BY ALL
"""

ROWS_TO_CELLS = f"WITH {WEIGHTS} FROM weights WHERE weight <> 0"

VOCABULARY_BAND = """
SELECT term_id, term, df, occurrences,
       CASE WHEN df <= least(50, n_docs / 20) THEN 'rare' WHEN df >= n_docs / 10 THEN 'common' ELSE 'kept' END AS band
FROM (SELECT term_id, count(DISTINCT doc_id) AS df, sum(n)::BIGINT AS occurrences FROM term_counts GROUP BY term_id)
LEFT JOIN vocabulary USING (term_id), (SELECT count(DISTINCT doc_id) AS n_docs FROM term_counts)
"""

COUNT_VECTORIZE = r"""
SELECT doc_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_idx, count(*) AS n
FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS term FROM documents)
GROUP BY doc_id, term
"""

TF_IDF_MATRIX = f"""
WITH dictionary AS (SELECT doc_id FROM revisions GROUP BY doc_id HAVING count(*) >= 20),
corpus AS (SELECT count(*) AS n_docs FROM dictionary),
pairs AS (SELECT doc_id, term_id, sum(n) AS n FROM term_counts SEMI JOIN dictionary USING (doc_id) GROUP BY ALL),
{TF_IDF}
FROM scores
"""

TF_IDF_FROM_CONCEPTS = f"""
WITH mapping AS (SELECT concept_id, min(doc_id) AS doc_id FROM concept_docs WHERE doc_id IS NOT NULL GROUP BY ALL),
pairs AS (SELECT doc_id, term_id, sum(n) AS n FROM concept_terms JOIN mapping USING (concept_id) GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs FROM pairs), {TF_IDF}
FROM scores
"""
