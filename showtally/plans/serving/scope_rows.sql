WITH user_grant AS (
    FROM user_grants WHERE username IS NOT NULL QUALIFY grant_id = min(grant_id) OVER (PARTITION BY username)
),
place AS (
    SELECT city, cinema, count(*) AS report_rows, sum(session) AS session, sum(bo) AS bo FROM cinema_report GROUP BY ALL
)
SELECT username, user_auth_role, user_auth_area, coalesce(sum(report_rows), 0)::BIGINT AS visible_rows,
       coalesce(sum(session), 0)::BIGINT AS session, coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo
FROM user_grant
LEFT JOIN place ON CASE user_auth_role
    WHEN 'admin' THEN true WHEN 'city' THEN city = user_auth_area WHEN 'cinema' THEN cinema = user_auth_area
END
GROUP BY ALL
