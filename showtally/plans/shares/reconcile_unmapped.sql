SELECT level, op_date, pos_cinema, CASE WHEN venue_id IS NULL THEN 'no_venue' ELSE 'no_name' END AS reason,
       count(*) AS session,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo
FROM (SELECT *, unnest(['center', 'city', 'cinema']) AS level FROM reported WHERE film IS NOT NULL) AS s
WHERE NOT EXISTS (FROM area WHERE area.pos_cinema = s.pos_cinema AND area.level = s.level)
GROUP BY ALL
