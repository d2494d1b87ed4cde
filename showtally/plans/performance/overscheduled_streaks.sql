WITH daily AS (
    SELECT pos_cinema, film, op_date, count(*) AS session, coalesce(sum(bo), 0) AS bo
    FROM past WHERE pos_cinema IS NOT NULL AND film IS NOT NULL GROUP BY ALL
),
overscheduled AS (
    FROM daily
    WINDOW day AS (PARTITION BY pos_cinema, op_date)
    QUALIFY sum(bo) OVER day > 0 AND bo * sum(session) OVER day < session * sum(bo) OVER day
),
numbered AS (
    SELECT *, op_date - (row_number() OVER (PARTITION BY pos_cinema, film ORDER BY op_date))::INT AS streak
    FROM overscheduled
)
SELECT pos_cinema, film, min(op_date) AS first_date, max(op_date) AS last_date, count(*)::INT AS days,
       sum(session)::BIGINT AS session, sum(bo)::DECIMAL(28, 2) AS bo
FROM numbered
GROUP BY pos_cinema, film, streak
HAVING count(*) >= 3
