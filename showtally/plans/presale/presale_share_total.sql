SELECT * EXCLUDE (level, film_center, city, cinema) RENAME (op_date AS presale_date)
FROM film_share
WHERE level = 'total' AND fetch_date IS NOT NULL
