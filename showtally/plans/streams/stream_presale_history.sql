SELECT snapshot_date AS fetch_date, op_date AS presale_date, film_center, city, film, count(*) AS session,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo, fetched_at
FROM tracked
WHERE is_final AND city IS NOT NULL AND film IS NOT NULL
GROUP BY ALL
