WITH member AS (
    SELECT own_code, cinema_code, show_date, coalesce(sum(sold_count), 0) AS sold, coalesce(sum(seats), 0) AS offered
    FROM set_member JOIN listed_show USING (cinema_code) GROUP BY ALL
),
compared AS (
    SELECT *, sum(CASE WHEN cinema_code = own_code THEN sold ELSE 0 END) OVER (PARTITION BY own_code, show_date) AS own
    FROM member
)
SELECT own_code, show_date, count(*) AS cinemas, max(own)::BIGINT AS own_sold, sum(sold)::BIGINT AS market_sold,
       coalesce(sum(offered) FILTER (cinema_code = own_code), 0)::BIGINT AS own_seats,
       sum(offered)::BIGINT AS market_seats, coalesce(max(own) / nullif(sum(sold), 0), 0) AS sold_share,
       1 + count(*) FILTER (cinema_code <> own_code AND sold > own) AS sold_rank
FROM compared
GROUP BY ALL
