WITH user_grant AS (
    FROM user_grants WHERE username IS NOT NULL QUALIFY grant_id = min(grant_id) OVER (PARTITION BY username)
),
served AS (
    SELECT username,
           row_number() OVER (PARTITION BY username ORDER BY session DESC, cinema, film, city, film_center) AS position,
           count(*) OVER (PARTITION BY username) AS total, film_center, city, cinema, film, session, people, seats, bo
    FROM user_grant
    JOIN (FROM cinema_report WHERE op_date = (SELECT today FROM clock)) ON CASE user_auth_role
        WHEN 'admin' THEN true WHEN 'city' THEN city = user_auth_area WHEN 'cinema' THEN cinema = user_auth_area
    END
    QUALIFY position <= 30
)
FROM served
UNION ALL BY NAME
SELECT username, 0 AS position, coalesce(max(total), 0) AS total, coalesce(sum(session), 0)::BIGINT AS session,
       coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
       coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo
FROM user_grant LEFT JOIN served USING (username)
GROUP BY username
