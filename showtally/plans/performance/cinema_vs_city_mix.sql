WITH own AS (
    SELECT *, dense_rank() OVER (ORDER BY op_date, film_center, city) AS city_day,
           session / sum(session) OVER (PARTITION BY op_date, film_center, city, cinema) AS own_share
    FROM cinema_report WHERE city IS NOT NULL
),
town AS (
    SELECT city_day, film, sum(session) / sum(sum(session)) OVER (PARTITION BY city_day) AS city_share
    FROM own GROUP BY city_day, film
)
SELECT place.op_date, place.film_center, place.city, cinema, sum(session)::BIGINT AS session, count(session) AS films,
       count(*) - count(session) AS missing_films, sum(abs(coalesce(own_share, 0) - city_share)) / 2 AS mix_distance
FROM (SELECT DISTINCT city_day, op_date, film_center, city, cinema FROM own) AS place
JOIN town USING (city_day)
LEFT JOIN own USING (city_day, cinema, film)
GROUP BY ALL
