"""DuckDB reference SQL for the queries in `cleaning`."""

from thawline.queries.common_sql import (
    CELLS,
    CLEAN_LOG,
    K_CORE,
    DISCARD_LISTS,
    IS_BOT,
    LENGTHS,
    TITLES,
    WHITE_SPACE,
)

CLASSIFY_TITLES = f"WITH {TITLES} SELECT doc_id, title, list_like, dated FROM titles"

BOT_LIST_REPORT = f"""
SELECT bot_name, count(rev_id) AS edits, count(DISTINCT doc_id) AS n_docs, count(DISTINCT user_id) AS n_accounts
FROM (SELECT DISTINCT trim(user_name, {WHITE_SPACE}) AS bot_name FROM bot_names)
LEFT JOIN revisions ON user_name = bot_name
WHERE bot_name <> '' GROUP BY bot_name
"""

CLEANING_FUNNEL = f"""
WITH {TITLES}, {DISCARD_LISTS}
SELECT outcome, count(*) AS edits, count(DISTINCT user_id) AS n_users, count(DISTINCT doc_id) AS n_docs
FROM (SELECT user_id, doc_id,
             CASE WHEN user_id IS NULL THEN 'hidden_user'
                  WHEN {IS_BOT} THEN 'bot'
                  WHEN ns IS DISTINCT FROM 0 THEN 'not_article'
                  WHEN list_like THEN 'list_title'
                  WHEN dated THEN 'dated_title'
                  WHEN doc_id IN (FROM discard_docs) THEN 'discarded_doc'
                  WHEN user_id IN (FROM discard_users) THEN 'discarded_user'
                  WHEN user_id = 0 THEN 'anonymous'
                  ELSE 'kept' END AS outcome
      FROM revisions LEFT JOIN titles USING (doc_id))
GROUP BY outcome
"""

CLEANING_RULE_SWEEP = f"""
WITH {TITLES},
log AS (FROM revisions LEFT JOIN titles USING (doc_id) WHERE user_id IS NOT NULL AND NOT {IS_BOT}),
rules AS (
    FROM (VALUES ('off'), ('listed'), ('ns0')) a(catalogue),
         (VALUES (false), (true)) b(drop_lists), (VALUES (false), (true)) c(drop_dated)
),
kept AS (
    SELECT rules.*, user_id, doc_id, count(*) AS n FROM rules, log
    WHERE CASE catalogue WHEN 'off' THEN true WHEN 'listed' THEN dated IS NOT NULL ELSE ns = 0 END
      AND (drop_lists AND list_like OR drop_dated AND dated) IS NOT TRUE
    GROUP BY ALL
)
SELECT catalogue, drop_lists, drop_dated, coalesce(sum(n), 0)::BIGINT AS edits, count(DISTINCT user_id) AS n_users,
       count(DISTINCT doc_id) AS n_docs, count(n) AS n_cells
FROM rules LEFT JOIN kept USING (catalogue, drop_lists, drop_dated) GROUP BY ALL
"""

ACTIVITY_HISTOGRAMS = f"""
WITH {CLEAN_LOG}, {LENGTHS}
SELECT 'doc' AS kind, doc_id AS id, count(*) AS edits, count(DISTINCT user_id) AS partners, n_words
FROM clean LEFT JOIN lengths USING (doc_id) GROUP BY doc_id, n_words
UNION ALL SELECT 'user', user_id, count(*), count(DISTINCT doc_id), NULL FROM clean GROUP BY user_id
"""

KEEP_LISTS = f"""
WITH {CLEAN_LOG}, {LENGTHS}
SELECT 'user' AS kind, user_id AS id FROM clean
UNION SELECT 'doc', doc_id FROM clean JOIN lengths USING (doc_id) WHERE n_words >= 100
"""

ACTIVITY_SUMMARY = f"""
WITH {CELLS}, {LENGTHS},
measures AS (
    SELECT 'doc_edits' AS measure, sum(edits)::BIGINT AS amount FROM cells GROUP BY doc_id
    UNION ALL SELECT 'doc_editors', count(*) FROM cells GROUP BY doc_id
    UNION ALL SELECT 'user_edits', sum(edits)::BIGINT FROM cells GROUP BY user_id
    UNION ALL SELECT 'user_docs', count(*) FROM cells GROUP BY user_id
    UNION ALL SELECT 'doc_words', n_words FROM lengths SEMI JOIN cells USING (doc_id)
)
SELECT measure, count(*) AS n_keys, avg(amount) AS mean_value, quantile_cont(amount, 0.5) AS median_value,
       quantile_cont(amount, 0.9) AS p90_value, max(amount) AS max_value
FROM measures GROUP BY measure
"""

ACTIVITY_CAP_SWEEP = f"""
WITH people AS (
    SELECT user_id, doc_id, count(DISTINCT doc_id) OVER (PARTITION BY user_id) AS reach
    FROM revisions WHERE user_id IS NOT NULL AND NOT {IS_BOT}
)
SELECT cap,
       count(DISTINCT user_id) FILTER (reach > cap) AS users_removed, count(*) FILTER (reach > cap) AS edits_removed,
       count(DISTINCT user_id) FILTER (reach <= cap) AS users_kept, count(*) FILTER (reach <= cap) AS edits_kept,
       count(DISTINCT doc_id) FILTER (reach <= cap) AS docs_kept
FROM (VALUES (100), (1000), (10000), (200000)) caps(cap) LEFT JOIN people ON true GROUP BY cap
"""

EDITOR_ENTROPY = f"""
WITH {CELLS}
SELECT user_id, sum(edits)::BIGINT AS edits, count(*) AS partners, round(sum(share * log2(1 / share)), 9) AS entropy
FROM (SELECT *, edits / sum(edits) OVER (PARTITION BY user_id) AS share FROM cells) GROUP BY user_id
"""

FILTER_MIN_PARTNERS = f"""
WITH {CELLS}
FROM (FROM cells QUALIFY count(*) OVER (PARTITION BY doc_id) >= 20) QUALIFY count(*) OVER (PARTITION BY user_id) >= 20
"""

FILTER_TOP_PERCENTILE = """
SELECT rev_id, user_id, doc_id, doc_rank
FROM revisions JOIN (
    SELECT doc_id, row_number() OVER (ORDER BY count(*), doc_id) - 1 AS doc_rank FROM revisions GROUP BY doc_id
    QUALIFY 10 * doc_rank >= 9 * count(*) OVER ()
) USING (doc_id)
"""

CORE_FILTER_DISTINCT = f"""
WITH RECURSIVE {CELLS},
candidates AS (
    SELECT 20 AS user_min, 20 AS doc_min, user_id, doc_id, 1 AS edits FROM cells
    QUALIFY count(*) OVER (PARTITION BY user_id) <= 200000
), {K_CORE},
marked AS (SELECT user_id, doc_id, core.edits AS kept FROM cells LEFT JOIN core USING (user_id, doc_id))
SELECT 'user' AS kind, user_id AS id, count(*) AS partners, count(kept) AS core_partners FROM marked GROUP BY user_id
UNION ALL SELECT 'doc', doc_id, count(*), count(kept) FROM marked GROUP BY doc_id
"""

CORE_THRESHOLD_SWEEP = f"""
WITH RECURSIVE {CELLS},
minimums AS (FROM (VALUES (20), (40)) u(user_min), (VALUES (20), (75)) d(doc_min)),
candidates AS (FROM minimums, cells), {K_CORE}
SELECT user_min, doc_min, count(DISTINCT user_id) AS n_users, count(DISTINCT doc_id) AS n_docs,
       count(edits) AS n_cells, coalesce(sum(edits), 0)::BIGINT AS edits
FROM minimums LEFT JOIN core USING (user_min, doc_min) GROUP BY user_min, doc_min
"""
