WITH loaded AS (
    SELECT pos_cinema, snapshot_date AS fetch_date, op_date AS presale_date, film, people, seats, bo
    FROM tracked
    WHERE film IS NOT NULL AND (CASE WHEN snapshot_date = yesterday THEN is_final ELSE is_first END)
)
SELECT level, film_center, city, cinema, fetch_date, presale_date, film, count(*) AS session,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo
FROM (FROM loaded JOIN area USING (pos_cinema) UNION ALL BY NAME SELECT *, 'total' AS level FROM loaded)
GROUP BY ALL
