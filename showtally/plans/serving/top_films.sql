SELECT op_date, level, film_center, city, cinema,
       row_number() OVER (
           PARTITION BY op_date, level, film_center, city, cinema ORDER BY session DESC, film
       )::INT AS film_rank,
       film, session
FROM film_sum
WHERE fetch_date IS NULL AND film IS NOT NULL
QUALIFY film_rank <= 10
