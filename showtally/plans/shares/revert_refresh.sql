WITH kept AS (
    SELECT pos_cinema, op_date, film, people, seats, bo, fetched_at
    FROM screening
    WHERE active AND film IS NOT NULL AND op_date BETWEEN snapshot_date AND snapshot_date + 21
      AND ((is_first AND snapshot_date = today) OR (is_final AND snapshot_date = yesterday AND op_date = yesterday))
)
SELECT level, film_center, city, cinema, op_date, film, count(*) AS session,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo, fetched_at
FROM (FROM kept JOIN area USING (pos_cinema) UNION ALL BY NAME SELECT *, 'total' AS level FROM kept)
GROUP BY ALL
