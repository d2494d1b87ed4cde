WITH scheduled AS (
    SELECT DISTINCT op_date, film, cinema, operating FROM screening
    WHERE is_newest AND active AND op_date BETWEEN today AND today + 15 AND pos_cinema IS NOT NULL AND film IS NOT NULL
),
expected AS (
    SELECT *, unnest((SELECT list(venue_id) FROM venue WHERE op_status = 1 AND cinema IS NOT NULL)) AS venue_id
    FROM (SELECT DISTINCT op_date, film FROM scheduled)
)
SELECT DISTINCT op_date, film_center, city, cinema, film
FROM expected
JOIN venue USING (venue_id)
ANTI JOIN (FROM scheduled WHERE operating) USING (op_date, film, cinema)
