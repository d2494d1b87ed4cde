SELECT film_center, city, cinema,
       count(*) FILTER (session_status = 'open') AS status_open,
       count(*) FILTER (session_status = 'planned') AS status_plan,
       count(*) FILTER (session_status = 'approved') AS status_approve,
       count(*) AS status_total
FROM current_row
WHERE active AND watchlisted AND in_hours AND pos_cinema IS NOT NULL AND op_date BETWEEN today - 6 AND today
GROUP BY ALL
