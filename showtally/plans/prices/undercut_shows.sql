WITH offer AS (
    SELECT cinema_code, movie_id, version, show_ts, min(price) AS price FROM listed_show WHERE price > 0 GROUP BY ALL
)
SELECT own_code, own.movie_id, own.version, own.show_ts, own.price, count(*) AS cheaper_offers,
       min(rival.price) AS best_price, first(rival.cinema_code ORDER BY rival.price, rival.cinema_code) AS best_rival
FROM offer AS own
JOIN set_member ON own_code = own.cinema_code AND set_member.cinema_code <> own_code
JOIN offer AS rival
  ON rival.cinema_code = set_member.cinema_code AND rival.movie_id = own.movie_id AND rival.version = own.version
WHERE rival.price < own.price AND abs(epoch(rival.show_ts) - epoch(own.show_ts)) <= 3600
GROUP BY ALL
