WITH step AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date FROM export WHERE is_final
),
sold AS (
    SELECT step.snapshot_date, pos_cinema, hall, session_ts, film,
           sum(people)::BIGINT AS people, coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo
    FROM step JOIN screening AS s ON s.snapshot_date = previous_date
    WHERE is_final AND active AND op_date >= step.snapshot_date AND hall IS NOT NULL
    GROUP BY ALL
),
later AS (SELECT snapshot_date, pos_cinema, hall, session_ts, [film] AS entry, active FROM screening WHERE is_final)
SELECT snapshot_date, pos_cinema, hall, session_ts, film,
       CASE WHEN bool_or(active) THEN 'replaced' WHEN bool_or(entry IS NOT DISTINCT FROM [film]) THEN 'cancelled'
            ELSE 'removed' END AS reason,
       people, bo
FROM sold
SEMI JOIN (FROM later) USING (snapshot_date, pos_cinema)
LEFT JOIN later USING (snapshot_date, pos_cinema, hall, session_ts)
WHERE people > 0
GROUP BY snapshot_date, pos_cinema, hall, session_ts, film, people, bo
HAVING count(*) FILTER (active AND entry IS NOT DISTINCT FROM [film]) = 0
