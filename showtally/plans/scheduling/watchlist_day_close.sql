SELECT calendar_date AS op_date, pos_cinema, film_center, city, cinema,
       count(*) FILTER (in_hours AND session_status = 'open') AS status_open,
       count(*) FILTER (in_hours AND session_status = 'planned') AS status_plan,
       count(*) FILTER (in_hours AND session_status = 'approved') AS status_approve,
       count(*) FILTER (in_hours) AS status_total, count(*) FILTER (NOT in_hours) AS off_hours
FROM screening
WHERE active AND watchlisted AND pos_cinema IS NOT NULL AND snapshot_date = yesterday
  AND ((is_final AND calendar_date = yesterday) OR (is_first AND calendar_date > yesterday))
GROUP BY ALL
