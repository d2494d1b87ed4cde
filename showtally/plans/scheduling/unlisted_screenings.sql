SELECT DISTINCT pos_cinema, hall, session_ts, film, cinema_code,
       EXISTS (FROM listed_show AS l WHERE l.cinema_code = s.cinema_code) AS cinema_in_feed
FROM screening AS s
WHERE is_newest AND session_status = 'open' AND op_date BETWEEN today + 1 AND today + 13
  AND hall IS NOT NULL AND operating AND cinema_code IS NOT NULL
  AND NOT EXISTS (
      FROM listed_show AS l WHERE l.cinema_code = s.cinema_code AND hall_name = hall AND show_ts = session_ts
  )
