WITH kept AS (
    SELECT cinema, film, predict_bo, (predict_bo::DECIMAL(28, 2) * 100)::HUGEINT AS cents
    FROM forecasts
    WHERE fetch_date = (SELECT today FROM clock) AND predict_date = fetch_date + 1 AND film IS NOT NULL
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY cinema, film) AND predict_bo > 0
),
slot AS (SELECT cinema, film FROM screening WHERE is_newest AND active AND op_date = today + 1),
quota AS (
    SELECT cinema, film, predict_bo, slots, coalesce(scheduled, 0) AS scheduled_sessions,
           slots * cents // sum(cents) OVER (PARTITION BY cinema) AS whole,
           slots * cents % sum(cents) OVER (PARTITION BY cinema) AS remainder
    FROM kept
    JOIN (SELECT cinema, count(*) AS slots FROM slot GROUP BY ALL) USING (cinema)
    LEFT JOIN (SELECT cinema, film, count(*) AS scheduled FROM slot GROUP BY ALL) USING (cinema, film)
)
SELECT cinema, film, predict_bo, slots, scheduled_sessions,
       (whole + (row_number() OVER (w ORDER BY remainder DESC, film) <= slots - sum(whole) OVER w)::INT)::BIGINT
           AS proposed_sessions
FROM quota
WINDOW w AS (PARTITION BY cinema)
