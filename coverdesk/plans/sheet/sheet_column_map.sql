WITH seen AS (
    SELECT modified_at, row_id, generate_subscripts(cells, 1) - 1 AS place, unnest(cells) AS cell
    FROM sheet_rows
)
SELECT cell.title AS title, last(cell.column_id ORDER BY modified_at, row_id, place) AS column_id,
       last(cell.type ORDER BY modified_at, row_id, place) AS column_type,
       last(place ORDER BY modified_at, row_id, place)::INT AS position,
       count(DISTINCT cell.column_id) AS id_count, count(DISTINCT cell.type) AS type_count
FROM seen
WHERE cell.title IS NOT NULL
GROUP BY cell.title
