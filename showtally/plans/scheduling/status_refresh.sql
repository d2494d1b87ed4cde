SELECT op_date, pos_cinema, film,
       CASE WHEN operating THEN film_center END AS film_center, CASE WHEN operating THEN city END AS city,
       CASE WHEN operating THEN cinema END AS cinema,
       count(*) FILTER (session_status = 'open') AS status_open,
       count(*) FILTER (session_status = 'planned') AS status_plan,
       count(*) FILTER (session_status = 'approved') AS status_approve,
       count(*) AS status_total, fetched_at::DATE AS fetch_date
FROM screening
WHERE is_newest AND active AND op_date BETWEEN today AND today + 15 AND pos_cinema IS NOT NULL AND film IS NOT NULL
GROUP BY ALL
