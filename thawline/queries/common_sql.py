"""CTEs and SQL fragments shared by the DuckDB reference queries.

The reference queries favour simplicity over speed: they use the pairwise joins and global sorts that
the Spark jobs avoid, which makes them an independent check.
"""

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

_MONTH_PATTERN = "Jan(uary)?|Feb(ruary)?|Mar(ch)?|Apr(il)?|May|June?|July?|Aug(ust)?|Sep(tember)?|Oct(ober)?|Nov(ember)?|Dec(ember)?"
_LIST_TITLE_PATTERN = "(lists?|index|rosters?|glossary) of |discography|line-up"
_DATED_TITLE_PATTERN = rf"(^|\?|(,|{_MONTH_PATTERN})[[:space:]]+)[0-9]|[[:space:]](in|before|at the)[[:space:]]+[0-9]{{4}}"

TITLES = f"""
titles AS (
    SELECT *,
           coalesce(regexp_matches(lower(title), '{_LIST_TITLE_PATTERN}'), false) AS list_like,
           coalesce(regexp_matches(title, '{_DATED_TITLE_PATTERN}'), false) AS dated
    FROM (SELECT doc_id, ns, trim(trim(title, {WHITE_SPACE}), '"') AS title FROM articles)
)"""

IS_BOT = f"coalesce(user_name IN (SELECT trim(b.user_name, {WHITE_SPACE}) FROM bot_names b), false)"

CLEAN_LOG = f"""{TITLES},
clean AS (
    SELECT user_id, doc_id FROM revisions
    WHERE user_id IS NOT NULL AND NOT {IS_BOT}
      AND doc_id IN (SELECT doc_id FROM titles WHERE ns = 0 AND NOT list_like AND NOT dated)
)"""

DISCARD_LISTS = """
discard_docs AS (SELECT doc_id FROM id_lists WHERE list_name = 'discard_docs' AND doc_id IS NOT NULL),
discard_users AS (SELECT user_id FROM id_lists WHERE list_name = 'discard_users' AND user_id IS NOT NULL)"""

LENGTHS = """
lengths AS (SELECT doc_id, sum(n)::BIGINT AS n_words FROM term_counts GROUP BY doc_id)"""

CELLS = """
cells AS (SELECT user_id, doc_id, count(*) AS edits FROM revisions WHERE user_id <> 0 GROUP BY ALL)"""

EMBEDDED_CELLS = """
cells AS (
    SELECT user_id, doc_id, count(*) AS edits FROM revisions SEMI JOIN doc_vectors USING (doc_id)
    WHERE user_id <> 0 GROUP BY ALL
)"""

TEST_USERS = """
test_users AS (
    SELECT user_id FROM (SELECT DISTINCT user_id FROM cells)
    QUALIFY row_number() OVER (ORDER BY md5('42:split:' || user_id)) <= count(*) OVER () // 10
)"""

HOLDOUT_SPLIT = f"""{TEST_USERS},
test_cells AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) >= 40 AS evaluated,
           row_number() OVER (PARTITION BY user_id ORDER BY md5('42:holdout:' || user_id || ':' || doc_id)) AS slot
    FROM cells SEMI JOIN test_users USING (user_id)
),
trial AS (SELECT user_id, doc_id, edits, slot <= 20 AS held_out FROM test_cells WHERE evaluated),
seen AS (SELECT user_id, doc_id, edits FROM trial WHERE NOT held_out)"""

MASKED_CELLS = """
validation_users AS (
    SELECT user_id FROM (SELECT DISTINCT user_id FROM cells)
    QUALIFY row_number() OVER (ORDER BY user_id) - 1 >= 19 * count(*) OVER () // 20
),
masked AS (
    SELECT * FROM cells SEMI JOIN validation_users USING (user_id)
    QUALIFY row_number() OVER (ORDER BY user_id, doc_id) % 5 = 1
)"""

WEIGHTS = """
weights AS (SELECT doc_id, (generate_subscripts(vec, 1) - 1)::INT AS topic, unnest(vec) AS weight FROM doc_vectors)"""

POLES = f"""{WEIGHTS},
poles AS (
    SELECT topic, side, doc_id, weight,
           row_number() OVER (PARTITION BY topic, side ORDER BY direction * weight, doc_id)::INT AS pole_rank
    FROM weights, (VALUES ('top', -1), ('bottom', 1)) sides(side, direction)
    QUALIFY pole_rank <= 20
)"""

REPLY_ANSWERS = """
answers AS (
    SELECT user_id, question AS topic, rating / 3 AS answer FROM replies
    WHERE question BETWEEN 0 AND 49 AND rating BETWEEN -3 AND 3
    QUALIFY row_number() OVER (PARTITION BY user_id, question ORDER BY replied_at DESC, reply_id DESC) = 1
)"""

DELIVERED_EDITS = r"""
delivered AS (
    SELECT f[1]::BIGINT AS rev_id, f[2]::BIGINT AS doc_id, f[4]::BIGINT AS user_id, nullif(f[5], '') AS user_name
    FROM (SELECT line_id, string_split(regexp_replace(raw_line, '\r$', ''), chr(9)) AS f
          FROM dump_lines WHERE feed = 'revisions')
    WHERE len(f) >= 5 AND regexp_full_match(concat_ws(chr(9), f[1], f[2], f[4]), '[0-9]{1,18}(\t[0-9]{1,18}){2}')
    QUALIFY row_number() OVER (PARTITION BY f[1]::BIGINT ORDER BY line_id DESC) = 1
)"""

# Requires the CTEs `pairs` (doc_id, term_id, n), with one row per document and term, and `corpus` (n_docs).
TF_IDF = """
scores AS (
    SELECT doc_id, term_id, df, ln(1 + n) * ln(n_docs / df) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY term_id) AS df FROM pairs), corpus
    WHERE df > least(50, n_docs / 20) AND df < n_docs / 10
)"""

FULL_CORPUS_TF_IDF = f"""
pairs AS (SELECT doc_id, term_id, sum(n) AS n FROM term_counts GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS n_docs FROM pairs), {TF_IDF}"""

# Requires the CTE `candidates` (user_min, doc_min, user_id, doc_id, edits).
# Iteratively prunes users and documents below the thresholds until convergence.
K_CORE = """
passes AS (
    SELECT *, false AS stable FROM candidates
    UNION ALL
    SELECT * EXCLUDE (ok), bool_and(ok) OVER (PARTITION BY user_min, doc_min)
    FROM (SELECT * EXCLUDE (stable),
                 sum(edits) OVER (PARTITION BY user_min, doc_min, user_id) >= user_min
                 AND sum(edits) OVER (PARTITION BY user_min, doc_min, doc_id) >= doc_min AS ok
          FROM passes WHERE NOT stable)
    QUALIFY ok
),
core AS (SELECT * EXCLUDE (stable) FROM passes WHERE stable)"""

# Requires the CTE `projections` (pool, user_id, topic, projection).
STRATIFIED_ANSWERS = """
cuts AS (
    SELECT pool, quantile_cont(projection, [1 / 7, 2 / 7, 3 / 7, 4 / 7, 5 / 7, 6 / 7]) AS cuts
    FROM projections GROUP BY pool
),
answers AS (
    SELECT pool, user_id, topic, len(list_filter(cuts, lambda cut: round(cut, 9) < projection))::INT AS answer_level,
           (answer_level - 3) / 3 AS answer
    FROM projections JOIN cuts USING (pool)
)"""
