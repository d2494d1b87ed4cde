SELECT op_date, snapshot_date, fetched_at, pos_cinema, hall, film_raw, session_ts, session_status, people, seats, bo
FROM current_row
