WITH closed AS (
    SELECT *, landed_at > snapshot_date + INTERVAL 32 HOUR AS late,
           max(fetched_at) FILTER (NOT late) OVER (PARTITION BY snapshot_date) AS closing_at,
           NOT late AND fetched_at = closing_at AND active AND op_date = snapshot_date AS stored
    FROM screening
    WHERE snapshot_date + INTERVAL 32 HOUR < (SELECT max(landed_at) FROM screenings)
)
SELECT snapshot_date, pos_cinema, closing_at AS fetched_at, count(*) FILTER (stored) AS session,
       coalesce(sum(people) FILTER (stored), 0)::BIGINT AS people,
       coalesce(sum(bo) FILTER (stored), 0)::DECIMAL(28, 2) AS bo, count(*) FILTER (late) AS late_rows
FROM closed GROUP BY ALL
