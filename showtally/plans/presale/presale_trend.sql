WITH point AS (
    SELECT *, dense_rank() OVER (ORDER BY film_center, city, cinema, op_date) AS chart
    FROM film_share WHERE level = 'cinema' AND fetch_date IS NOT NULL
)
SELECT line.film_center, line.city, line.cinema, line.op_date AS presale_date, film, fetch_date,
       coalesce(bo_percent, 0) AS bo_percent, bo_percent IS NOT NULL AS observed
FROM (SELECT DISTINCT chart, film_center, city, cinema, op_date, film FROM point) AS line
JOIN (SELECT DISTINCT chart, fetch_date FROM point) AS axis USING (chart)
LEFT JOIN point USING (chart, film, fetch_date)
