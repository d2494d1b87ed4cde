SELECT * EXCLUDE (level, fetch_date, city, cinema)
FROM film_share
WHERE level = 'center' AND fetch_date IS NULL
