WITH copied AS (
    SELECT *, 'share' AS report, fetched_at::DATE AS fetch_date FROM reported WHERE op_date >= today
    UNION ALL
    SELECT *, 'share', fetched_at::DATE FROM screening
    WHERE active AND is_first AND snapshot_date = yesterday
      AND op_date BETWEEN yesterday AND least(yesterday + 21, today - 1)
    UNION ALL
    SELECT *, 'presale', snapshot_date FROM tracked WHERE is_newest OR (is_first AND snapshot_date = yesterday)
)
SELECT report, fetch_date, op_date AS show_date, film_center, city, cinema, film, count(*) AS session,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo
FROM copied
WHERE cinema IS NOT NULL AND film IS NOT NULL
GROUP BY ALL
