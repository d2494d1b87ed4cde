WITH coming AS (FROM screening WHERE is_newest AND active AND op_date BETWEEN today AND today + 2),
clash AS (
    SELECT DISTINCT pos_cinema, hall, session_ts FROM coming AS s
    WHERE EXISTS (
        FROM coming AS earlier
        WHERE earlier.pos_cinema = s.pos_cinema AND earlier.hall = s.hall
          AND earlier.session_ts < s.session_ts AND earlier.session_ts > s.session_ts - INTERVAL 60 MINUTE
    )
)
SELECT v.pos_cinema, v.cinema, v.city, count(s.session_ts) AS session,
       count(*) FILTER (session_status <> 'open') AS not_on_sale,
       count(*) FILTER (watchlisted AND NOT in_hours) AS off_hours,
       count(*) FILTER (people > seats) AS oversold,
       (SELECT count(*) FROM clash WHERE clash.pos_cinema = v.pos_cinema) AS hall_clashes
FROM (FROM venue ANTI JOIN suspended_venues USING (cinema)) AS v
LEFT JOIN coming AS s ON s.pos_cinema = v.pos_cinema
WHERE v.op_status = 1 AND v.pos_cinema IS NOT NULL
GROUP BY v.pos_cinema, v.cinema, v.city
