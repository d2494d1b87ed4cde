WITH loaded AS (
    SELECT pos_cinema, op_date, film, people, seats, bo,
           CASE WHEN op_date = yesterday THEN yesterday + 1 ELSE yesterday END AS fetch_date
    FROM screening
    WHERE active AND film IS NOT NULL AND snapshot_date = yesterday
      AND ((is_final AND op_date = yesterday) OR (is_first AND op_date BETWEEN yesterday + 1 AND yesterday + 21))
)
SELECT level, film_center, city, cinema, op_date, film, count(*) AS session,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo, fetch_date
FROM (FROM loaded JOIN area USING (pos_cinema) UNION ALL BY NAME SELECT *, 'total' AS level FROM loaded)
GROUP BY ALL
