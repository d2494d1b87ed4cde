SELECT DISTINCT pos_cinema, hall, session_ts, film, calendar_date AS op_date, cinema, city
FROM screening
WHERE active AND watchlisted AND NOT in_hours
