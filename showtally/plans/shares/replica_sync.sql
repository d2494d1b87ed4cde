SELECT op_date, film_center, city, cinema, film, count(*) AS session,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo, fetched_at, is_newest AS copied
FROM screening
WHERE active AND film IS NOT NULL AND cinema IS NOT NULL AND op_date BETWEEN snapshot_date AND snapshot_date + 21
  AND (is_newest OR (is_final AND snapshot_date = yesterday AND op_date < today))
GROUP BY ALL
