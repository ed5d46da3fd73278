WITH RECURSIVE
worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlapping AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT o.doc_id, o.partner
    FROM overlapping o JOIN sizes a ON a.doc_id = o.doc_id JOIN sizes b ON b.doc_id = o.partner
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.partner FROM reachable r JOIN links l ON l.doc_id = r.reached
)
SELECT
    s.doc_id,
    s.size AS n_shingles,
    (SELECT min(reached) FROM reachable r WHERE r.doc_id = s.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s
