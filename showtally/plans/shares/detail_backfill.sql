WITH placed AS (
    SELECT DISTINCT file_path, max(snapshot_date) OVER () AS today
    FROM csv_line
    WHERE snapshot_date IS NOT NULL AND regexp_full_match(
        file_path, CASE WHEN snapshot_date < DATE '2020-08-05' THEN '[^/]+/reexport/[^/]+' ELSE '[^/]+/[^/]+' END
    )
),
dated AS (
    SELECT *, (session_ts - INTERVAL 6 HOUR)::DATE AS op_date,
           regexp_replace(film_raw, '（.*?）|\(.*?\)|[\x09-\x0D\p{Z}]', '', 'g') AS cleaned
    FROM csv_screening JOIN placed USING (file_path)
    WHERE session_status IN ('open', 'planned', 'approved')
)
SELECT op_date, pos_cinema, film_center, city, cinema, hall, coalesce(film, cleaned) AS film,
       strftime(session_ts, '%H:%M') AS session_time, session_status, people, seats, bo,
       CASE WHEN people = 0 THEN 0 ELSE round_even(bo / people * 100, 0) / 100 END AS avg_price,
       coalesce(round_even(people / nullif(seats, 0) * 100 * 100, 0) / 100, 0) AS occupancy
FROM dated LEFT JOIN title_aliases ON variant = cleaned LEFT JOIN venue USING (pos_cinema)
WHERE op_date = snapshot_date OR (snapshot_date = today AND op_date BETWEEN today AND today + 21)
