SELECT snapshot_date, fetched_at AS update_time, max(landed_at) AS loaded_at, max(landed_at)::DATE AS fetch_date,
       count(*) AS row_count,
       row_number() OVER (ORDER BY max(landed_at) DESC, snapshot_date DESC, fetched_at DESC) = 1 AS is_last_load
FROM screenings
GROUP BY snapshot_date, fetched_at
