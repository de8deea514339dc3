"""DuckDB reference SQL for the queries in `deliveries`."""

from thawline.queries.common_sql import DELIVERED_EDITS, TITLES, WHITE_SPACE
from thawline.queries.matrices_sql import USER_DOC_MATRIX

AUDIT_INPUTS = """
SELECT 'repeated_edits' AS check_name, count(*) - count(DISTINCT rev_id) AS n FROM revisions
UNION ALL SELECT 'hidden_user_edits', count(*) FROM revisions WHERE user_id IS NULL
UNION ALL SELECT 'uncatalogued_edits', count(*) FROM revisions ANTI JOIN articles USING (doc_id)
UNION ALL SELECT 'renamed_users', count(*)
    FROM (SELECT 1 FROM revisions WHERE user_id <> 0 GROUP BY user_id HAVING count(DISTINCT user_name) > 1)
UNION ALL SELECT 'articles_without_terms', count(*) FROM articles ANTI JOIN term_counts USING (doc_id) WHERE ns = 0
UNION ALL SELECT 'articles_without_vector', count(*) FROM articles ANTI JOIN doc_vectors USING (doc_id) WHERE ns = 0
UNION ALL SELECT 'vectors_without_article', count(*) FROM doc_vectors ANTI JOIN articles USING (doc_id)
UNION ALL SELECT 'repeated_term_pairs', count(*)
    FROM (SELECT 1 FROM term_counts GROUP BY doc_id, term_id HAVING count(*) > 1)
UNION ALL SELECT 'unknown_terms', count(DISTINCT term_id) FROM term_counts ANTI JOIN vocabulary USING (term_id)
UNION ALL SELECT 'unmapped_concepts', count(DISTINCT concept_id)
    FROM concept_terms ANTI JOIN (FROM concept_docs WHERE doc_id IS NOT NULL) USING (concept_id)
UNION ALL SELECT 'ambiguous_concepts', count(*)
    FROM (SELECT 1 FROM concept_docs GROUP BY concept_id HAVING count(DISTINCT doc_id) > 1)
"""

READ_PAGE_VIEWS = """
SELECT snapshot_id, generate_subscripts(entries, 1)::INT AS view_rank,
       replace(json_extract_string(unnest(entries), '$.article'), '_', ' ') AS title
FROM (SELECT snapshot_id, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.items[0].articles[*]') entries
      FROM page_views)
"""

_MERGED_EDITS = f"""{DELIVERED_EDITS},
stored AS (SELECT DISTINCT rev_id, doc_id, user_id, user_name FROM revisions),
merged AS (FROM delivered UNION ALL FROM stored ANTI JOIN delivered USING (rev_id))"""

MERGE_REVISIONS = f"""
WITH {_MERGED_EDITS}
SELECT merged.*,
       CASE WHEN stored.rev_id IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS status
FROM merged LEFT JOIN stored ON merged.rev_id = stored.rev_id
"""

MATRIX_ADD_DELIVERY = f"""
WITH {_MERGED_EDITS}
SELECT user_id, doc_id, edits, edits - coalesce(earlier, 0) AS delta
FROM (SELECT user_id, doc_id, count(*) AS edits FROM merged WHERE user_id <> 0 GROUP BY ALL)
LEFT JOIN (SELECT user_id, doc_id, count(*) AS earlier FROM stored GROUP BY ALL) USING (user_id, doc_id)
"""

DELIVERED_ARTICLES = f"""
delivered AS (
    SELECT f[1]::BIGINT AS doc_id, f[2]::INT AS ns, trim(trim(array_to_string(f[3:], ','), {WHITE_SPACE}), '"') AS title
    FROM (SELECT line_id, string_split(trim(raw_line, {WHITE_SPACE}), chr(9)) AS f
          FROM dump_lines WHERE feed = 'articles')
    WHERE len(f) >= 3 AND regexp_full_match(f[1], '[0-9]{{1,18}}') AND regexp_full_match(f[2], '[0-9]{{1,9}}')
    QUALIFY row_number() OVER (PARTITION BY f[1]::BIGINT ORDER BY line_id DESC) = 1
)"""

UPSERT_ARTICLES = f"""
WITH {TITLES}, {DELIVERED_ARTICLES},
stored AS (SELECT doc_id, ns, title FROM titles),
merged AS (FROM delivered UNION ALL FROM stored ANTI JOIN delivered USING (doc_id))
SELECT merged.*,
       CASE WHEN stored.doc_id IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS status
FROM merged LEFT JOIN stored ON merged.doc_id = stored.doc_id
"""

DELIVERED_WORDS = r"""
delivered AS (
    SELECT f[1]::BIGINT AS doc_id, f[2]::BIGINT AS term_id, f[3]::BIGINT AS n
    FROM (SELECT string_split(regexp_replace(raw_line, '\r$', ''), chr(9)) AS f
          FROM dump_lines WHERE feed = 'term_counts')
    WHERE regexp_full_match(array_to_string(f[:3], chr(9)), '[0-9]{1,18}(\t[0-9]{1,18}){2}')
      AND try_cast(f[3] AS BIGINT) <> 0
)"""

REFRESH_DOCUMENT_FREQUENCY = f"""
WITH {DELIVERED_WORDS}
SELECT term_id, count(DISTINCT doc_id) FILTER (was) AS df_before, count(DISTINCT doc_id) FILTER (stays) AS df_after
FROM (SELECT doc_id, term_id, true AS was, doc_id NOT IN (SELECT doc_id FROM delivered) AS stays FROM term_counts
      UNION ALL SELECT doc_id, term_id, false, true FROM delivered)
GROUP BY term_id
"""

DELIVERY_TO_MATRIX = f"""
WITH old_edits AS (SELECT DISTINCT rev_id, doc_id, user_id, user_name FROM revisions),
old_matrix AS (WITH revisions AS (FROM old_edits) FROM ({USER_DOC_MATRIX})),
new_edits AS ({MERGE_REVISIONS}),
new_pages AS ({UPSERT_ARTICLES}),
new_words AS (WITH {DELIVERED_WORDS} FROM delivered UNION ALL FROM term_counts ANTI JOIN delivered USING (doc_id)),
new_matrix AS (
    WITH revisions AS (FROM new_edits), term_counts AS (FROM new_words),
         articles AS (SELECT doc_id, ns, '"' || title || '"' AS title FROM new_pages)
    FROM ({USER_DOC_MATRIX})
)
SELECT user_id, doc_id, coalesce(o.edits, 0) AS edits_before, coalesce(n.edits, 0) AS edits_after,
       o.split AS split_before, n.split AS split_after
FROM old_matrix o FULL JOIN new_matrix n USING (user_id, doc_id)
"""
