SELECT film_center, city, coalesce(format, 'other') AS format, isodow(op_date) >= 6 AS weekend,
       hour(session_ts)::INT AS start_hour, count(*) AS session,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo,
       coalesce(sum(people) / nullif(sum(seats), 0), 0) * 100 AS occupancy,
       coalesce(sum(bo) / nullif(sum(people), 0), 0) AS avg_price, count(*) FILTER (people = 0) AS empty_sessions
FROM past
WHERE city IS NOT NULL
GROUP BY ALL
