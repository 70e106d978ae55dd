"""Equivalent DuckDB queries for the jobs in :mod:`tillwise.llm.jobs` that SQL expresses exactly."""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
reached (vec_id, target) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links ON one = target
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(target) AS component_id, vec_id = min(target) AS kept
FROM reached GROUP BY vec_id
"""

# Text is hex-encoded, two digits per byte, because DuckDB slices strings by character.
REPEATED_PASSAGES = """
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(coalesce(text, '')), '..') AS bytes FROM documents
),
placed AS (
    SELECT doc_id, unnest(bytes) AS byte, unnest(range(len(bytes))) AS place FROM texts
),
strings AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place
                                         ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS ahead
    FROM placed
),
judged AS (
    SELECT *, length(ahead) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS is_repeat
    FROM strings
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (own ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS is_gone,
           bool_or(is_repeat) OVER (own ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_gone
    FROM judged WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (is_gone) AS n_removed,
       count(*) FILTER (is_gone AND follows_gone IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_gone), '')))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
