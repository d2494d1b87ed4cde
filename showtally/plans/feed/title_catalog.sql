SELECT film_raw, cleaned, film, format, watchlisted, count(*) AS row_count
FROM screenings JOIN title USING (film_raw)
GROUP BY ALL
