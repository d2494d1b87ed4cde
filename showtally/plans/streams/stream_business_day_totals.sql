SELECT snapshot_date, fetched_at, city, op_date + INTERVAL 6 HOUR AS day_start, op_date + INTERVAL 30 HOUR AS day_end,
       count(*) AS session,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo
FROM screening
WHERE active AND session_ts IS NOT NULL
GROUP BY ALL
