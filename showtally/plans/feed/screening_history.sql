WITH state AS (
    SELECT DISTINCT pos_cinema, hall, session_ts, film_raw, session_status, export_no FROM screening
    WHERE pos_cinema IS NOT NULL AND hall IS NOT NULL AND session_ts IS NOT NULL
),
run AS (
    SELECT * EXCLUDE (export_no), min(export_no) AS first_no, count(*) AS exports
    FROM (
        SELECT *, export_no - row_number() OVER (
            PARTITION BY pos_cinema, hall, session_ts, film_raw, session_status ORDER BY export_no
        ) AS run_no
        FROM state
    )
    GROUP BY ALL
)
SELECT pos_cinema, hall, session_ts, film_raw, session_status,
       opening.fetched_at AS valid_from, closing.fetched_at AS valid_to, exports
FROM run
JOIN export AS opening ON opening.export_no = first_no
LEFT JOIN export AS closing ON closing.export_no = first_no + exports
