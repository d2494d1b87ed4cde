SELECT * EXCLUDE (level, fetch_date)
FROM film_share
WHERE level = 'cinema' AND fetch_date IS NULL
