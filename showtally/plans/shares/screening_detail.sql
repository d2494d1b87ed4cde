SELECT op_date, pos_cinema, film_center, city, cinema, hall, film, strftime(session_ts, '%H:%M') AS session_time,
       session_status, people, seats, bo,
       CASE WHEN people = 0 THEN 0 ELSE round_even(bo / people * 100, 0) / 100 END AS avg_price,
       coalesce(round_even(people / nullif(seats, 0) * 100 * 100, 0) / 100, 0) AS occupancy
FROM reported
