SELECT fetch_date, predict_date, city,
       row_number() OVER (request ORDER BY nullif(predict_bo_percent, 'NaN'::DOUBLE) DESC, forecast_id) AS position,
       count(*) OVER request AS total, forecast_id, film_center, cinema, film, predict_bo, predict_bo_percent
FROM forecasts
WHERE fetch_date IS NOT NULL AND predict_date IS NOT NULL AND city IS NOT NULL
WINDOW request AS (PARTITION BY fetch_date, predict_date, city)
QUALIFY position <= 30
