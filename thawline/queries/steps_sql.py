"""DuckDB reference SQL for the exact queries in `steps`."""

from thawline.queries.common_sql import (
    CELLS,
    CLEAN_LOG,
    K_CORE,
    DISCARD_LISTS,
    IS_BOT,
    LENGTHS,
    TITLES,
    HOLDOUT_SPLIT,
    FULL_CORPUS_TF_IDF,
)
from thawline.queries.recommendations_sql import (
    EDIT_RANKS,
    EVALUATE_QUESTIONNAIRE,
    PER_USER_METRICS,
    POPULAR_RANKING,
    SUMMARY,
    VIEW_RANKS,
)

_EDITS = "SELECT rev_id, user_id, doc_id FROM revisions"

DROP_ANONYMOUS = f"{_EDITS} WHERE user_id <> 0"

DROP_BOTS = f"{_EDITS} WHERE NOT {IS_BOT}"

KEEP_ARTICLES = f"{_EDITS} SEMI JOIN (FROM articles WHERE ns = 0) USING (doc_id)"

DROP_LIST_TITLES = (
    f"WITH {TITLES} {_EDITS} ANTI JOIN (FROM titles WHERE list_like) USING (doc_id)"
)

DROP_DATED_TITLES = (
    f"WITH {TITLES} {_EDITS} ANTI JOIN (FROM titles WHERE dated) USING (doc_id)"
)

KEEP_IDS = f"{_EDITS} SEMI JOIN (SELECT user_id FROM id_lists WHERE list_name = 'panel_users') USING (user_id)"

DROP_IDS = f"WITH {DISCARD_LISTS} {_EDITS} ANTI JOIN discard_docs USING (doc_id)"

INTERACTION_MATRIX = f"WITH {CELLS} FROM cells"

CLEAN_EDITS = f"WITH {CLEAN_LOG} SELECT user_id, doc_id, count(*) AS edits FROM clean GROUP BY ALL"

USER_ACTIVITY = """
SELECT user_id, count(*) AS edits, count(DISTINCT doc_id) AS partners FROM revisions WHERE user_id <> 0 GROUP BY ALL
"""

DOC_ACTIVITY = """
SELECT doc_id, count(*) AS edits, count(DISTINCT user_id) AS partners FROM revisions WHERE user_id <> 0 GROUP BY ALL
"""

DOC_LENGTHS = f"WITH {LENGTHS} FROM lengths"

KEEP_LIST_SUMMARY = f"""
WITH {CLEAN_LOG}, {LENGTHS}
SELECT (SELECT count(DISTINCT user_id) FROM clean) AS n_users, count(*) AS n_docs,
       avg(edits) AS mean_doc_edits, avg(editors) AS mean_doc_editors
FROM (SELECT count(*) AS edits, count(DISTINCT user_id) AS editors
      FROM clean JOIN lengths USING (doc_id) WHERE n_words >= 100 GROUP BY doc_id)
"""

FILTER_MIN_ACTIVITY = (
    f"WITH {CELLS} FROM cells QUALIFY sum(edits) OVER (PARTITION BY user_id) >= 20"
)

FILTER_MAX_ACTIVITY = (
    f"WITH {CELLS} FROM cells QUALIFY count(*) OVER (PARTITION BY user_id) <= 200000"
)

CORE_FILTER = f"""
WITH RECURSIVE {CELLS}, candidates AS (SELECT 20 AS user_min, 20 AS doc_min, * FROM cells), {K_CORE}
SELECT user_id, doc_id, edits FROM core
"""

MAP_CONCEPTS = """
SELECT doc_id, term_id, n FROM concept_terms
JOIN (SELECT concept_id, min(doc_id) AS doc_id FROM concept_docs GROUP BY ALL) USING (concept_id)
WHERE doc_id IS NOT NULL
"""

DOCUMENT_FREQUENCY = """
SELECT term_id, count(DISTINCT doc_id) AS df, sum(n)::BIGINT AS occurrences FROM term_counts GROUP BY ALL
"""

PRUNE_VOCABULARY = f"WITH {FULL_CORPUS_TF_IDF} SELECT DISTINCT term_id, df FROM scores"

TF_IDF = f"WITH {FULL_CORPUS_TF_IDF} FROM scores"

DENSE_INDEX = "SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS doc_idx FROM revisions GROUP BY doc_id"

MATRIX_INFO = f"""
WITH {CELLS} SELECT count(DISTINCT user_id) AS n_rows, count(DISTINCT doc_id) AS n_cols, count(*) AS n_values FROM cells
"""

BINARIZE = (
    f"WITH {CELLS} SELECT user_id AS row_id, doc_id AS col_id, 1 AS value FROM cells"
)

TRANSPOSE = "SELECT term_id AS row_id, doc_id AS col_id, sum(n)::BIGINT AS value FROM term_counts GROUP BY ALL"

MATRIX_ADD = f"""
SELECT doc_id AS row_id, term_id AS col_id, sum(n)::BIGINT AS value
FROM (FROM term_counts UNION ALL {MAP_CONCEPTS}) GROUP BY ALL
"""

MATRIX_SCALE = f"""
WITH {CELLS}
SELECT user_id AS row_id, doc_id AS col_id, edits / sum(edits) OVER (PARTITION BY doc_id) AS value FROM cells
"""

CELLS_TO_ROWS = """
SELECT doc_id AS row_id, term_id // 65536 AS segment,
       list(term_id ORDER BY term_id) AS indices, list(n ORDER BY term_id) AS values
FROM (SELECT doc_id, term_id, sum(n)::BIGINT AS n FROM term_counts GROUP BY ALL) GROUP BY row_id, segment
"""

DECODE_IDS = f"WITH {CELLS}, {TITLES} SELECT cells.*, title FROM cells LEFT JOIN titles USING (doc_id)"

ERASE_HOLDOUT = f"WITH {CELLS}, {HOLDOUT_SPLIT} SELECT user_id, doc_id, edits FROM test_cells WHERE slot > 20 OR NOT evaluated"

LABEL_RECOMMENDATIONS = f"WITH {CELLS}, {HOLDOUT_SPLIT}, {TITLES}, {VIEW_RANKS}, {POPULAR_RANKING}, {PER_USER_METRICS} FROM labelled"

PRECISION_RECALL_AT_K = f"WITH {CELLS}, {HOLDOUT_SPLIT}, {EDIT_RANKS}, {POPULAR_RANKING}, {PER_USER_METRICS} FROM per_user"

METRIC_SUMMARY = f"WITH per_user AS ({EVALUATE_QUESTIONNAIRE}) {SUMMARY}"
