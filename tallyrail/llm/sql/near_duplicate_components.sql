-- Compares every two documents that share a shingle, and follows the links to their end.
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT one.doc_id AS source, other.doc_id AS target, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT source, target FROM common
    JOIN sizes AS one ON one.doc_id = source JOIN sizes AS other ON other.doc_id = target
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON other = source
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
