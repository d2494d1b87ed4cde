SELECT * EXCLUDE (fetch_date)
FROM film_share
WHERE fetch_date IS NULL
