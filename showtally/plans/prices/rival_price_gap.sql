SELECT own_code, show_date, movie_name,
       count(*) FILTER (cinema_code = own_code) AS own_shows, count(*) FILTER (cinema_code <> own_code) AS rival_shows,
       avg(price) FILTER (cinema_code = own_code) AS own_avg_price,
       avg(price) FILTER (cinema_code <> own_code) AS rival_avg_price,
       min(price) FILTER (cinema_code <> own_code) AS rival_min_price, own_avg_price / rival_avg_price AS price_index
FROM set_member JOIN listed_show USING (cinema_code)
WHERE price > 0 AND movie_name IS NOT NULL
GROUP BY own_code, show_date, movie_name
HAVING own_shows > 0 AND rival_shows > 0
