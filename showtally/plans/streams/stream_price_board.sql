WITH sighting AS (
    SELECT *, pulled_at = max(pulled_at) OVER (PARTITION BY cinema_code, hall_name, movie_id, show_ts) AS is_last
    FROM pulled_show
    WHERE cinema_code IS NOT NULL AND hall_name IS NOT NULL AND movie_id IS NOT NULL AND show_ts IS NOT NULL
)
SELECT cinema_code, hall_name, movie_id, show_ts, min(price) FILTER (is_last) AS price,
       max(sold_count) FILTER (is_last) AS sold_count, min(pulled_at) AS first_seen, max(pulled_at) AS last_seen
FROM sighting
GROUP BY ALL
