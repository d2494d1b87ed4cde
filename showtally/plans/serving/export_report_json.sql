SELECT op_date, film_center, city, cinema, hall, film, strftime(session_ts, '%H:%M') AS session_time,
       session_status, people, seats, bo
FROM reported
