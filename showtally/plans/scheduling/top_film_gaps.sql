WITH scheduled AS (
    FROM screening
    WHERE is_newest AND active AND op_date IN (today + 1, today + 2) AND cinema IS NOT NULL AND film IS NOT NULL
),
leader AS (
    SELECT op_date, film, row_number() OVER (PARTITION BY op_date ORDER BY count(*) DESC, film)::INT AS film_rank
    FROM scheduled GROUP BY op_date, film QUALIFY film_rank <= 3
),
candidate AS (FROM venue ANTI JOIN suspended_venues USING (cinema) WHERE op_status = 1 AND cinema IS NOT NULL)
SELECT DISTINCT op_date AS presale_date, film_center, city, cinema, film, film_rank
FROM (SELECT *, unnest((SELECT list(venue_id) FROM candidate)) AS venue_id FROM leader)
JOIN candidate USING (venue_id)
ANTI JOIN (FROM scheduled WHERE session_status = 'open') USING (op_date, film, cinema)
