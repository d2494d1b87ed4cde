WITH listed AS (
    SELECT *, list_position(['栖梧同城', '澄屿同城', '栖梧同城', '无此同城', '砚浦同城', '岚渚同城'], city) AS place
    FROM film_sum WHERE level = 'city' AND fetch_date IS NULL AND film IS NOT NULL
)
SELECT op_date, row_number() OVER (PARTITION BY op_date ORDER BY place, session DESC, film, film_center) AS position,
       film_center, city, film, session
FROM listed
WHERE place > 0
