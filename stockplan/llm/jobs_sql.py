"""DuckDB reference queries for the corpus jobs whose results can be expressed exactly in SQL."""

EXACT_DEDUP = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       text_sha256
FROM (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
      FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

NEAR_DEDUP = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words, range(1, greatest(len(words) - 2, 2)) AS starts
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n : n + 3], ' ') FOR n IN starts]) AS shingle
    FROM split WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""
