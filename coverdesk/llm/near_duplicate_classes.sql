-- Every two documents that share a shingle are compared, so this suits small tables only.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        len(words) AS n_words
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER reading, lead(word, 2) OVER reading) AS shingle
    FROM words
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM sized own JOIN sized other USING (shingle)
    GROUP BY own.doc_id, own.size, other.doc_id, other.size
    HAVING 100 * count(*) >= 90 * (own.size + other.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
    min(reached) AS component_id
FROM reach
GROUP BY doc_id
