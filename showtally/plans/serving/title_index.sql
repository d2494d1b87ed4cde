WITH indexed AS (
    SELECT DISTINCT op_date, film, lower(film) AS folded FROM reported WHERE film <> ''
),
entry AS (
    SELECT DISTINCT op_date, film, unnest([folded[start:start], folded[start:start + 1]]) AS piece
    FROM (SELECT *, unnest(generate_series(1, length(folded))) AS start FROM indexed)
)
SELECT piece, film, count(*) AS dates, min(op_date) AS first_date, max(op_date) AS last_date FROM entry GROUP BY ALL
