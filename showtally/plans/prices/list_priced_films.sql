SELECT DISTINCT own_code, show_date, movie_name
FROM set_member JOIN listed_show USING (cinema_code)
WHERE movie_name IS NOT NULL
