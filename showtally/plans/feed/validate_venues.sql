SELECT * FROM (
    SELECT 'repeated_pos_cinema' AS problem, pos_cinema AS name, count(*) AS n FROM venues GROUP BY pos_cinema
    UNION ALL SELECT 'shared_code', cinema_code, count(*) FROM venue GROUP BY cinema_code
    UNION ALL SELECT 'cinema_in_several_cities', cinema, count(DISTINCT [city]) FROM venue GROUP BY cinema
    UNION ALL SELECT 'city_in_several_centers', city, count(DISTINCT [film_center]) FROM venue GROUP BY city
)
WHERE name IS NOT NULL AND n > 1
