SELECT * EXCLUDE (level, cinema) RENAME (op_date AS presale_date)
FROM film_share
WHERE level = 'city' AND fetch_date IS NOT NULL
