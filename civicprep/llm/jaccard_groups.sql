WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM worded, unnest(range(1, greatest(len(words) - 3, 2))) AS starts(start)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 75 * (x.size + y.size - shared)
), roots AS (
    WITH RECURSIVE reached AS (
        FROM links UNION SELECT reached.one, links.other FROM reached JOIN links ON reached.other = links.one
    )
    SELECT one AS doc_id, min(other) AS root FROM reached GROUP BY one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(root, doc_id) AS component_id
FROM worded LEFT JOIN sizes USING (doc_id) LEFT JOIN roots USING (doc_id)
