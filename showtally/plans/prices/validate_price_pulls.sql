WITH pull AS (
    SELECT account_id, pulled_at, count(*) FILTER (page_no = 0 AND status = 1) > 0 AS good,
           max(totalpage) FILTER (page_no = 0 AND status = 1) AS totalpage,
           coalesce(list(DISTINCT page_no) FILTER (page_no >= 1 AND status = 1), []) AS received,
           count(*) FILTER (status IS DISTINCT FROM 1) AS failed_pages,
           count(*) - count(DISTINCT page_no) AS repeated_pages
    FROM price_pages GROUP BY ALL
)
SELECT account_id, pulled_at, good, totalpage, len(received) AS pages_received,
       len([n FOR n IN generate_series(1, totalpage) IF n NOT IN received]) AS pages_missing,
       failed_pages, repeated_pages,
       good AND pulled_at = max(pulled_at) OVER (PARTITION BY account_id, good) AS in_use
FROM pull
