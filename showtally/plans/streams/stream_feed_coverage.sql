SELECT pos_cinema, count(DISTINCT export_no) AS exports_seen,
       (SELECT count(*) FROM export) - min(export_no) + 1 - count(DISTINCT export_no) AS exports_missed,
       count(DISTINCT export_no) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late_exports,
       arg_max(fetched_at, export_no) AS last_fetched_at, NOT bool_or(is_newest) AS silent
FROM screening
WHERE pos_cinema IS NOT NULL
GROUP BY pos_cinema
