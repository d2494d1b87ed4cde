SELECT snapshot_date, fetched_at, calendar_date AS show_date,
       row_number() OVER (PARTITION BY snapshot_date, fetched_at ORDER BY calendar_date)::INT AS position,
       calendar_date BETWEEN snapshot_date AND snapshot_date + 21 AS in_horizon
FROM screening
WHERE active AND session_ts IS NOT NULL
GROUP BY snapshot_date, fetched_at, calendar_date
