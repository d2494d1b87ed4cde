SELECT account_id, cinema_code, hall_name, movie_id, show_ts, pulled_at, lag(pulled_at) OVER w AS previous_pulled_at,
       lag(min(price)) OVER w AS old_price, min(price) AS new_price
FROM pulled_show
WHERE cinema_code IS NOT NULL AND hall_name IS NOT NULL AND movie_id IS NOT NULL AND show_ts IS NOT NULL
  AND price IS NOT NULL
GROUP BY account_id, cinema_code, hall_name, movie_id, show_ts, pulled_at
WINDOW w AS (PARTITION BY account_id, cinema_code, hall_name, movie_id, show_ts ORDER BY pulled_at)
QUALIFY old_price <> new_price
