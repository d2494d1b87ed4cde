WITH found AS (
    SELECT DISTINCT own_code, cinema_code AS compete_cinema_code, strftime(show_ts, '%H:%M:%S') AS show_time,
           movie_name, hall_name, version, price, sold_count, seats
    FROM set_member JOIN listed_show USING (cinema_code)
    WHERE cinema_code <> own_code AND show_date = (SELECT max(pulled_at)::DATE + 1 FROM price_pages)
      AND show_ts::TIME BETWEEN TIME '18:00:00' AND TIME '21:00:00'
)
SELECT own_code,
       row_number() OVER (
           PARTITION BY own_code
           ORDER BY show_time, compete_cinema_code, movie_name, hall_name, version, price, sold_count, seats
       ) AS position,
       count(*) OVER (PARTITION BY own_code) AS total, * EXCLUDE (own_code)
FROM found
QUALIFY position <= 30
