WITH showing AS (
    SELECT DISTINCT op_date, pos_cinema, hall, film_raw, coalesce(format, '数字2D') AS needs, session_ts AS starts,
           session_ts + to_minutes(CASE WHEN minutes > 0 THEN minutes ELSE 120 END) AS ends
    FROM reported LEFT JOIN film_runtimes USING (film)
    WHERE pos_cinema IS NOT NULL AND hall IS NOT NULL
),
stretch AS (
    SELECT *, lead(since) OVER (PARTITION BY op_date, pos_cinema, hall ORDER BY since) AS till
    FROM (SELECT DISTINCT op_date, pos_cinema, hall, unnest([starts, ends]) AS since FROM showing)
),
busy AS (
    SELECT op_date, pos_cinema, hall, sum(seconds)::BIGINT AS busy_seconds,
           coalesce(sum(seconds) FILTER (running > 1), 0)::BIGINT AS overlap_seconds
    FROM (
        SELECT op_date, pos_cinema, hall, since, date_diff('second', since, till) AS seconds, count(*) AS running
        FROM stretch JOIN showing USING (op_date, pos_cinema, hall)
        WHERE starts <= since AND till <= ends
        GROUP BY ALL
    )
    GROUP BY ALL
),
equipment AS (SELECT pos_cinema, hall, flatten(list(coalesce(formats, []))) AS formats FROM hall_formats GROUP BY ALL)
SELECT op_date, pos_cinema, hall, count(*) AS shows, min(starts) AS first_start, max(ends) AS last_end,
       busy_seconds, overlap_seconds, date_diff('second', min(starts), max(ends)) - busy_seconds AS idle_seconds,
       sum((NOT list_contains(formats, needs))::INT)::BIGINT AS wrong_format
FROM showing JOIN busy USING (op_date, pos_cinema, hall) LEFT JOIN equipment USING (pos_cinema, hall)
GROUP BY op_date, pos_cinema, hall, busy_seconds, overlap_seconds
