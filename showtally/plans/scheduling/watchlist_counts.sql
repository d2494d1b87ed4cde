SELECT calendar_date AS op_date, pos_cinema, film_center, city, cinema,
       count(*) FILTER (session_status = 'open') AS status_open,
       count(*) FILTER (session_status = 'planned') AS status_plan,
       count(*) FILTER (session_status = 'approved') AS status_approve,
       count(*) AS status_total
FROM screening JOIN day_source ON day = calendar_date AND day_source.export_no = screening.export_no
WHERE active AND watchlisted AND in_hours AND pos_cinema IS NOT NULL
GROUP BY ALL
