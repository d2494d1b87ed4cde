WITH predicted AS (
    SELECT predict_date, cinema, film, arg_max(predict_bo, forecast_id) AS forecast
    FROM forecasts
    WHERE predict_date = fetch_date + 1 AND cinema IS NOT NULL AND film IS NOT NULL AND predict_bo IS NOT NULL
      AND predict_date IN (SELECT snapshot_date FROM export) AND predict_date < (SELECT today FROM clock)
    GROUP BY ALL
),
actual AS (
    SELECT op_date AS predict_date, cinema, film, sum(bo) AS sold FROM outcome WHERE film IS NOT NULL GROUP BY ALL
)
SELECT predict_date, cinema, count(*) AS films, sum(forecast)::DECIMAL(28, 2) AS predict_bo,
       coalesce(sum(sold), 0)::DECIMAL(28, 2) AS actual_bo,
       sum(abs(coalesce(forecast, 0) - coalesce(sold, 0)))::DECIMAL(28, 2) AS abs_error,
       CASE WHEN actual_bo > 0 THEN abs_error / actual_bo END AS error_ratio
FROM predicted FULL JOIN actual USING (predict_date, cinema, film)
GROUP BY predict_date, cinema
HAVING count(forecast) > 0
