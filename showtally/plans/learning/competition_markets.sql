WITH RECURSIVE pair AS (
    SELECT DISTINCT own_code, compete_cinema_code FROM competitor WHERE own_code <> compete_cinema_code
),
link(cinema_code, neighbour) AS (FROM pair UNION SELECT compete_cinema_code, own_code FROM pair),
-- Each code passes its name on through all greater codes that it can reach.
reached(cinema_code, origin) AS (
    SELECT cinema_code, cinema_code FROM link
    UNION
    SELECT neighbour, origin FROM reached JOIN link USING (cinema_code) WHERE origin < neighbour
)
SELECT cinema_code, market, count(*) OVER (PARTITION BY market) AS market_size,
       count(*) FILTER (cinema_code IN (SELECT own_code FROM pair)) OVER (PARTITION BY market) AS own_cinemas
FROM (SELECT cinema_code, min(origin) AS market FROM reached GROUP BY ALL)
