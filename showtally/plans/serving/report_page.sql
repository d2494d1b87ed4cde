SELECT op_date, film_center,
       row_number() OVER (PARTITION BY op_date, film_center ORDER BY session DESC, cinema, film, city) AS position,
       count(*) OVER (PARTITION BY op_date, film_center) AS total, city, cinema, film, session, people, seats, bo
FROM cinema_report
WHERE film_center IS NOT NULL
QUALIFY position BETWEEN 31 AND 60
