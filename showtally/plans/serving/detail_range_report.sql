WITH detail AS (
    SELECT film_center, city, cinema, hall, strftime(session_ts, '%H:%M') AS session_time, op_date, film, people, bo
    FROM reported WHERE op_date BETWEEN today - 6 AND today
)
SELECT row_number() OVER (
           ORDER BY film_center DESC, city DESC, cinema DESC, hall, session_time, op_date, film, people, bo
       ) AS position,
       ceil(position / 30)::BIGINT AS page, *
FROM detail
