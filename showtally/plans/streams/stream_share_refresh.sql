SELECT op_date, film_center, city, cinema, film, count(*) AS session,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo, fetched_at
FROM current_row
WHERE active AND op_date <= snapshot_date + 21 AND cinema IS NOT NULL AND film IS NOT NULL
GROUP BY ALL
