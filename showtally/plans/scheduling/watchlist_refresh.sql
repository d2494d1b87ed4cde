SELECT calendar_date AS op_date, pos_cinema, film_center, city, cinema,
       count(*) FILTER (session_status = 'open') AS status_open,
       count(*) FILTER (session_status = 'planned') AS status_plan,
       count(*) FILTER (session_status = 'approved') AS status_approve,
       count(*) AS status_total, fetched_at::DATE AS fetch_date
FROM screening
WHERE active AND watchlisted AND in_hours AND pos_cinema IS NOT NULL AND calendar_date >= snapshot_date
  AND (is_newest OR (is_final AND snapshot_date = yesterday AND calendar_date < today))
GROUP BY ALL
