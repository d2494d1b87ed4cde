SELECT DISTINCT edge.*, movie_name, show_date, strftime(show_ts, '%H:%M:%S') AS show_time,
       price, sold_count, hall_name, seats, version
FROM edge LEFT JOIN listed_show ON cinema_code = compete_cinema_code
WHERE EXISTS (FROM good_pull)
