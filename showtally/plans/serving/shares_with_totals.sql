SELECT op_date, grouping(film) = 1 AS is_total, film_center, city, film, count(*) AS session,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo,
       CASE WHEN grouping(film) = 0
            THEN round_even(coalesce(sum(people) / nullif(sum(seats), 0), 0) * 100 * 100, 0) / 100 END AS occupancy
FROM reported
WHERE city IS NOT NULL AND film IS NOT NULL
GROUP BY GROUPING SETS ((op_date, film_center, city, film), (op_date))
