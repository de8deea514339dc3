"""DuckDB reference SQL for the exact corpus queries. Uses all-pairs comparison, so it only suits small tables."""

_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Connected components. Requires `items` (id) and `links` (id, other), with each edge in both directions.
_COMPONENTS_CTE = """
reached AS (
    SELECT id, id AS other FROM items
    UNION SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[{_WHITESPACE_CHARS}]+', ' ', 'g') AS plain FROM documents)
WINDOW copies AS (PARTITION BY plain)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^{_WHITESPACE_CHARS}]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS s
    FROM texts WHERE len(words) > 0
),
items AS (SELECT id, count(s) AS n FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
links AS (
    SELECT shared.id, other
    FROM (SELECT a.id, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL) shared
    JOIN items one ON one.id = shared.id JOIN items two ON two.id = other
    WHERE 100 * shared.n >= 85 * (one.n + two.n - shared.n)
), {_COMPONENTS_CTE}
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept FROM items JOIN components USING (id)
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM items WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id <> b.id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END
), {_COMPONENTS_CTE}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id
"""

_TERMS_EXPR = (
    "regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
    r"'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
)

BENCHMARK_MATCHES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_TERMS_EXPR} AS terms, len(terms) AS n FROM documents
),
corpus AS (SELECT count(*) AS n_docs, sum(n) AS n_terms FROM docs WHERE n > 0),
wanted AS (SELECT DISTINCT item_id, unnest({_TERMS_EXPR}) AS term FROM benchmark),
counts AS (SELECT *, count(*) AS tf FROM (SELECT number, doc_id, n, unnest(terms) AS term FROM docs) GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, n_docs
),
scores AS (
    SELECT item_id, doc_id,
           sum(w * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms))))::BIGINT AS score
    FROM counts JOIN weights USING (term) JOIN wanted USING (term), corpus GROUP BY item_id, doc_id, number
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

INFILLING_REPORT = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n, sha256(concat('1:', doc_id)) AS digest FROM documents
),
hashed AS (SELECT *, [('0x' || digest[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h FROM drawn),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           '<P>' || substr(body, 1, a) AS prefix, '<M>' || substr(body, a + 1, b - a) AS middle,
           '<S>' || substr(body, b + 1) AS suffix,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM hashed
)
SELECT doc_id, n, form, IF(form = 'plain', NULL, a) AS prefix_chars, IF(form = 'plain', NULL, b - a) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle WHEN 'spm' THEN suffix || prefix || middle
              ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""
