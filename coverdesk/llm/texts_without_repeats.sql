-- Every string of 400 bytes is listed, so this suits small tables only. A byte is two hex digits.
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(digits) // 2 AS n_bytes
    FROM documents
), stretches AS (
    -- Cutting from short stretches saves walking a long text once for each of its strings.
    SELECT doc_id, origin, substr(digits, 2 * origin + 1, 2 * 799) AS stretch
    FROM (SELECT *, unnest(range(0, n_bytes - 399, 400)) AS origin FROM texts)
), strings AS (
    SELECT doc_id, origin + shift AS start,
        md5_number(substr(stretch, 2 * shift + 1, 800)) AS digest
    FROM (SELECT *, unnest(range(strlen(stretch) // 2 - 399)) AS shift FROM stretches)
), stops AS (
    SELECT doc_id, start, true AS is_repeat
    FROM strings
    QUALIFY count(*) OVER (PARTITION BY digest) > 1
    UNION ALL
    SELECT doc_id, n_bytes, false FROM texts
), gaps AS (
    SELECT doc_id, is_repeat, start AS gap_end,
        lag(start + 400, 1, 0) OVER (PARTITION BY doc_id ORDER BY start) AS gap_start
    FROM stops
    QUALIFY gap_start = 0 OR gap_start < gap_end
), widened AS (
    -- A gap grows to whole characters. The bytes 80 to BF continue a character.
    SELECT *,
        if(gap_start = 0, 0, 2 * gap_start - strlen(
            regexp_extract(substr(digits, 2 * gap_start - 3, 6), '([89AB].)*$')
        )) AS first_digit,
        2 * gap_end + strlen(
            regexp_extract(substr(digits, 2 * gap_end + 1, 6), '^([89AB].)*')
        ) AS end_digit
    FROM gaps JOIN texts USING (doc_id)
)
SELECT doc_id, n_bytes,
    (n_bytes - sum(gap_end - gap_start))::BIGINT AS n_removed,
    count(*) FILTER (is_repeat) AS n_spans,
    sha256(unhex(string_agg(
        substr(digits, 2 * gap_start + 1, 2 * (gap_end - gap_start)), '' ORDER BY gap_start
    ))) AS kept_sha256,
    bool_or(is_repeat) AS has_repeats,
    decode(unhex(string_agg(
        substr(digits, first_digit + 1, end_digit - first_digit), '' ORDER BY gap_start
    ))) AS text
FROM widened
GROUP BY doc_id, n_bytes
