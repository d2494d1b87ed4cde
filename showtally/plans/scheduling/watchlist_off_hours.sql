SELECT calendar_date AS op_date, pos_cinema, film_center, city, cinema, hall, film,
       strftime(session_ts, '%H:%M:%S') AS session_time, session_status, people, seats, bo, feed_occupancy AS occupancy
FROM screening JOIN day_source ON day = calendar_date AND day_source.export_no = screening.export_no
WHERE active AND watchlisted AND NOT in_hours
