"""DuckDB reference SQL for the results of the `streams` queries once all input has been processed."""

from thawline.queries.common_sql import DELIVERED_EDITS, IS_BOT, WEIGHTS
from thawline.queries.recommendations_sql import REPLY_SCORES

_DEDUPLICATED_EDITS = "once AS (SELECT DISTINCT rev_id, doc_id, rev_ts, user_id, user_name FROM revisions WHERE user_id <> 0)"
_IS_ARTICLE = "doc_id IN (SELECT doc_id FROM articles WHERE ns = 0)"

STREAM_INGEST_REVISIONS = f"""
WITH {DELIVERED_EDITS}
SELECT *, user_id <> 0 AND NOT {IS_BOT} AND {_IS_ARTICLE} AS usable FROM delivered
"""

STREAM_ACTIVITY = f"""
WITH {_DEDUPLICATED_EDITS}
SELECT kind, id, count(*) AS edits, count(DISTINCT partner) AS partners, count(*) >= 20 AS active
FROM (SELECT 'user' AS kind, user_id AS id, doc_id AS partner FROM once
      UNION ALL SELECT 'doc', doc_id, user_id FROM once)
GROUP BY kind, id
"""

STREAM_INTERACTION_MATRIX = f"""
WITH {_DEDUPLICATED_EDITS}
SELECT user_id, doc_id, count(*) AS edits, max(rev_id) AS last_rev_id FROM once
WHERE NOT {IS_BOT} AND {_IS_ARTICLE} GROUP BY ALL
"""

STREAM_MONTHLY_POPULARITY = f"""
WITH {_DEDUPLICATED_EDITS}
SELECT edit_month, row_number() OVER (PARTITION BY edit_month ORDER BY edits DESC, doc_id)::INT AS pop_rank,
       doc_id, edits
FROM (SELECT strftime(rev_ts, '%Y-%m') AS edit_month, doc_id, count(*) AS edits FROM once GROUP BY ALL)
QUALIFY pop_rank <= 300
"""

STREAM_TOPIC_ANSWERS = f"""
WITH {_DEDUPLICATED_EDITS}, {WEIGHTS}
FROM (SELECT user_id, count(*) AS edits, topic, round(sum(weight), 9) AS projection
      FROM once JOIN weights USING (doc_id) GROUP BY user_id, topic)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY abs(projection) DESC, topic) = 1
"""

STREAM_NEWCOMER_RECOMMENDATIONS = f"""
WITH {REPLY_SCORES}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, doc_id)::INT AS pos, doc_id, score
FROM scores ANTI JOIN (SELECT user_id, doc_id FROM answers JOIN poles USING (topic)) USING (user_id, doc_id)
QUALIFY pos <= 20
"""
