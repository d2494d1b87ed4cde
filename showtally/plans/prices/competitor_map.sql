SELECT own_code, own_name, compete_cinema_code, compete_cinema_name, compete_relation, city, film_center
FROM edge
