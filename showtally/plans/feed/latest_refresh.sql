SELECT snapshot_date, fetched_at AS update_time, max(landed_at) AS loaded_at, count(*) AS row_count,
       max(landed_at)::DATE AS fetch_date
FROM screenings
GROUP BY snapshot_date, fetched_at
ORDER BY loaded_at DESC, snapshot_date DESC, update_time DESC
LIMIT 1
