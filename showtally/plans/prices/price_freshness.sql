WITH supplied AS (
    SELECT cinema_code, max(pulled_at) AS pulled_at,
           count(DISTINCT (movie_name, show_ts, price, sold_count, hall_name, seats, version)) AS shows
    FROM pulled_show AS s
    WHERE pulled_at = (SELECT max(pulled_at) FROM good_pull AS g WHERE g.account_id = s.account_id)
      AND show_ts::DATE BETWEEN pulled_at::DATE AND pulled_at::DATE + 14
    GROUP BY ALL
),
stamped AS (SELECT *, (SELECT max(pulled_at)::DATE FROM price_pages) AS fetch_date FROM edge)
SELECT own_code, compete_cinema_code, compete_relation, fetch_date, coalesce(sum(shows), 0)::BIGINT AS shows, pulled_at,
       (fetch_date + 1 - pulled_at::DATE)::INT AS age_days
FROM stamped LEFT JOIN supplied ON cinema_code = compete_cinema_code
WHERE EXISTS (FROM good_pull)
GROUP BY ALL
