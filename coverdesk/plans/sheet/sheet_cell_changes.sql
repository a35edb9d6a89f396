WITH edits AS (
    SELECT *, lag(cells) OVER (PARTITION BY row_id ORDER BY modified_at) AS earlier
    FROM (SELECT DISTINCT * FROM sheet_rows)
), places AS (
    SELECT *, unnest(generate_series(1, greatest(len(cells), len(earlier)))) AS i
    FROM edits
    WHERE earlier IS NOT NULL
)
SELECT row_id, timezone('UTC', modified_at) AS changed_at, (i - 1)::INT AS position,
       coalesce(cells[i].title, earlier[i].title) AS title,
       coalesce(earlier[i].value, '') AS old_value, coalesce(cells[i].value, '') AS new_value
FROM places
WHERE old_value != new_value
