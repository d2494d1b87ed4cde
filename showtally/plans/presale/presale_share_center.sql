SELECT * EXCLUDE (level, city, cinema) RENAME (op_date AS presale_date)
FROM film_share
WHERE level = 'center' AND fetch_date IS NOT NULL
