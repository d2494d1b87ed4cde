SELECT * EXCLUDE (level, fetch_date, film_center, city, cinema)
FROM film_share
WHERE level = 'total' AND fetch_date IS NULL
