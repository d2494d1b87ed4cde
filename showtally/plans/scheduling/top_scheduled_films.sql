SELECT op_date, film_center, city,
       row_number() OVER (PARTITION BY op_date, film_center, city ORDER BY count(*) DESC, film)::INT AS film_rank,
       film, count(*) AS status_total
FROM screening
WHERE is_newest AND active AND op_date BETWEEN today AND today + 15
  AND operating AND city IS NOT NULL AND film IS NOT NULL
GROUP BY op_date, film_center, city, film
QUALIFY film_rank <= 10
