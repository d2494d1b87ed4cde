WITH scheduled AS (
    SELECT op_date, pos_cinema, film, session_status, CASE WHEN operating THEN film_center END AS film_center,
           CASE WHEN operating THEN city END AS city, CASE WHEN operating THEN cinema END AS cinema
    FROM screening
    WHERE is_newest AND active AND op_date BETWEEN today AND today + 15 AND pos_cinema IS NOT NULL AND film IS NOT NULL
),
unscheduled AS (
    SELECT DISTINCT op_date, film_center, city, cinema, film
    FROM (
        SELECT *, unnest((SELECT list(venue_id) FROM venue WHERE op_status = 1 AND cinema IS NOT NULL)) AS venue_id
        FROM (SELECT DISTINCT op_date, film FROM scheduled)
    )
    JOIN venue USING (venue_id)
    ANTI JOIN scheduled USING (op_date, film, cinema)
),
listed AS (
    SELECT screening.* REPLACE (calendar_date AS op_date)
    FROM screening JOIN day_source ON day = calendar_date AND day_source.export_no = screening.export_no
    WHERE active AND watchlisted
),
-- The two reports of counts store one row per feed cinema, which is named here; the others store every row.
stacked AS (
    SELECT 'detail' AS report, op_date, film_center, city, cinema, film, session_status, people, bo FROM reported
    UNION ALL BY NAME SELECT 'status' AS report, * FROM scheduled
    UNION ALL BY NAME SELECT 'unscheduled' AS report, * FROM unscheduled
    UNION ALL BY NAME
    SELECT 'watchlist' AS report, op_date, pos_cinema, film_center, city, cinema, session_status
    FROM listed WHERE in_hours AND pos_cinema IS NOT NULL
    UNION ALL BY NAME
    SELECT 'off_hours' AS report, op_date, film_center, city, cinema, film, session_status, people, bo
    FROM listed WHERE NOT in_hours
)
SELECT report, op_date, film_center, city, cinema, film,
       count(DISTINCT pos_cinema) + count(*) FILTER (pos_cinema IS NULL) AS row_count,
       count(*) FILTER (session_status = 'open') AS status_open,
       count(*) FILTER (session_status = 'planned') AS status_plan,
       count(*) FILTER (session_status = 'approved') AS status_approve,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo
FROM stacked
GROUP BY ALL
