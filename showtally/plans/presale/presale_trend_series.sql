WITH point AS (
    SELECT *, dense_rank() OVER (ORDER BY film_center, city, op_date) AS chart
    FROM film_share WHERE level = 'city' AND fetch_date IS NOT NULL
)
SELECT line.film_center, line.city, line.op_date AS presale_date, film,
       list(fetch_date ORDER BY fetch_date) AS fetch_dates,
       list(coalesce(occupancy, 0) ORDER BY fetch_date) AS occupancy,
       list(coalesce(people_per_session, 0) ORDER BY fetch_date) AS people_per_session,
       list(coalesce(avg_price, 0) ORDER BY fetch_date) AS avg_price
FROM (SELECT DISTINCT chart, film_center, city, op_date, film FROM point) AS line
JOIN (SELECT DISTINCT chart, fetch_date FROM point) AS axis USING (chart)
LEFT JOIN point USING (chart, film, fetch_date)
GROUP BY ALL
