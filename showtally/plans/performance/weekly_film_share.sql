WITH weekly AS (
    SELECT film_center, city, date_trunc('week', op_date)::DATE AS week_start, film, count(*) AS session,
           coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
           coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo
    FROM past WHERE city IS NOT NULL AND film IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce(bo / nullif(sum(bo) OVER chart, 0), 0) * 100 AS bo_percent,
       row_number() OVER (chart ORDER BY bo DESC, film)::INT AS bo_rank,
       (sum(bo) OVER (PARTITION BY film_center, city, film ORDER BY week_start))::DECIMAL(28, 2) AS running_bo
FROM weekly
WINDOW chart AS (PARTITION BY film_center, city, week_start)
