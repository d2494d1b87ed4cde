WITH booking AS (
    SELECT DISTINCT snapshot_date AS held_on, op_date, pos_cinema, hall, session_ts, film FROM screening
    WHERE is_final AND active AND pos_cinema IS NOT NULL AND hall IS NOT NULL AND film IS NOT NULL
),
step AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM export WHERE is_final QUALIFY previous_date IS NOT NULL
),
earlier AS (FROM step JOIN booking ON held_on = previous_date AND op_date >= snapshot_date),
later AS (FROM step JOIN booking ON held_on = snapshot_date AND op_date >= snapshot_date)
SELECT snapshot_date, pos_cinema, previous_date, count(*) FILTER (earlier.held_on IS NULL) AS added,
       count(*) FILTER (later.held_on IS NULL) AS dropped, count(*) FILTER (earlier.held_on < later.held_on) AS kept
FROM earlier FULL JOIN later USING (snapshot_date, previous_date, pos_cinema, hall, session_ts, film)
GROUP BY ALL
