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
    WHERE session_status IN ('open', 'planned', 'approved') AND film_raw IS NOT NULL
),
loaded AS (
    SELECT pos_cinema, op_date, coalesce(film, cleaned) AS film, people, seats, bo
    FROM dated LEFT JOIN title_aliases ON variant = cleaned
    WHERE op_date = snapshot_date OR (snapshot_date = today AND op_date BETWEEN today AND today + 21)
)
SELECT level, film_center, city, cinema, op_date, film, count(*) AS session,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo
FROM (FROM loaded JOIN area USING (pos_cinema) UNION ALL BY NAME SELECT *, 'total' AS level FROM loaded)
GROUP BY ALL
