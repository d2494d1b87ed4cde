WITH pair AS (
    SELECT fetch_date, presale_date, false AS added FROM presale_calendar
    UNION ALL
    SELECT fetch_date, fetch_date + unnest([0, 1, 2]), true
    FROM (SELECT today + unnest([0, 1, 2, 3, 4, 5, 6]) AS fetch_date FROM clock)
)
SELECT fetch_date, presale_date, bool_and(added) AS added
FROM pair
WHERE fetch_date IS NOT NULL AND presale_date IS NOT NULL
GROUP BY ALL
