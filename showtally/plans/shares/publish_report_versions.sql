WITH loaded AS (FROM screening WHERE active AND op_date BETWEEN snapshot_date AND snapshot_date + 21),
seen AS (
    SELECT reader, op_date, fetched_at, pos_cinema, film, people, bo
    FROM (SELECT *, unnest(['early', 'stopped', 'final']) AS reader FROM loaded)
    WHERE (is_final AND snapshot_date = yesterday AND (reader = 'early' OR op_date < today))
       OR (reader = 'stopped' AND is_first AND snapshot_date = today)
       OR (reader = 'final' AND is_newest)
),
stored AS (
    SELECT reader, 'detail' AS report, op_date, fetched_at, people, bo FROM seen
    UNION ALL
    SELECT reader, level, op_date, fetched_at, sum(people), sum(bo)
    FROM (FROM seen JOIN area USING (pos_cinema) UNION ALL BY NAME SELECT *, 'total' AS level FROM seen)
    WHERE film IS NOT NULL
    GROUP BY reader, level, op_date, fetched_at, film_center, city, cinema, film
)
SELECT reader, report, op_date, fetched_at, count(*) AS row_count, coalesce(sum(people), 0)::BIGINT AS people,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo
FROM stored GROUP BY ALL
