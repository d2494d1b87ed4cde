SELECT film_center, city, film, op_date AS presale_date, fetch_date, people, bo,
       lag(fetch_date) OVER w AS previous_date, people - lag(people) OVER w AS people_pickup,
       (bo - lag(bo) OVER w)::DECIMAL(28, 2) AS bo_pickup
FROM film_sum
WHERE level = 'city' AND fetch_date IS NOT NULL AND film IS NOT NULL
WINDOW w AS (PARTITION BY film_center, city, film, op_date ORDER BY fetch_date)
