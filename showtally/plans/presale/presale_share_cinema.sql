SELECT * EXCLUDE (level) RENAME (op_date AS presale_date)
FROM film_share
WHERE level = 'cinema' AND fetch_date IS NOT NULL
