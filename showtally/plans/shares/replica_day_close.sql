WITH copied AS (
    FROM reported WHERE op_date = yesterday
    UNION ALL
    FROM screening WHERE active AND is_first AND op_date = snapshot_date AND op_date <> yesterday
)
SELECT op_date, film_center, city, cinema, film, count(*) AS session,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo, fetched_at::DATE AS fetch_date
FROM copied
WHERE cinema IS NOT NULL AND film IS NOT NULL
GROUP BY ALL
