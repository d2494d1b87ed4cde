WITH run AS (
    SELECT 1 AS run, export.*, true AS written FROM export, clock WHERE is_final AND snapshot_date = yesterday
    UNION ALL SELECT 2, *, true FROM export WHERE is_newest
    UNION ALL SELECT 3, export.*, is_newest FROM export, clock WHERE is_first AND snapshot_date = today
),
loaded AS (
    SELECT 'film_share' AS family, * FROM screening WHERE active AND op_date BETWEEN snapshot_date AND snapshot_date + 21
    UNION ALL SELECT 'presale_share', * FROM tracked
),
stored AS (
    SELECT export_no, true AS written, 'screening_detail' AS report, people, bo FROM loaded WHERE family = 'film_share'
    UNION ALL
    SELECT export_no, true, family || '_' || level, sum(people), sum(bo)
    FROM (
        SELECT family, export_no, op_date, film, people, bo, area.* FROM loaded JOIN area USING (pos_cinema)
        UNION ALL BY NAME SELECT family, export_no, op_date, film, people, bo, 'total' AS level FROM loaded
    )
    WHERE film IS NOT NULL
    GROUP BY family, export_no, level, op_date, film_center, city, cinema, film
),
entry AS (
    SELECT *, unnest(['screening_detail'] || flatten([
        ['film_share_' || level, 'presale_share_' || level] FOR level IN ['total', 'center', 'city', 'cinema']
    ])) AS report
    FROM run
)
SELECT run, report, snapshot_date, fetched_at, CASE WHEN written THEN 'written' ELSE 'skipped' END AS outcome,
       count(stored.export_no) AS rows_written, coalesce(sum(people), 0)::BIGINT AS people_written,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo_written
FROM entry LEFT JOIN stored USING (export_no, written, report)
GROUP BY ALL
