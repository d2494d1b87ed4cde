SELECT op_date, film_center, city, cinema, film, session, people, seats, bo
FROM cinema_report
