SELECT op_date, pos_cinema, count(*) FILTER (is_first) AS session_first, count(*) FILTER (is_final) AS session_final,
       coalesce(sum(bo) FILTER (is_first), 0)::DECIMAL(28, 2) AS bo_first,
       coalesce(sum(bo) FILTER (is_final), 0)::DECIMAL(28, 2) AS bo_final,
       coalesce(sum(CASE WHEN is_final THEN people ELSE -people END), 0)::BIGINT AS people_change,
       coalesce(sum(CASE WHEN is_final THEN bo ELSE -bo END), 0)::DECIMAL(28, 2) AS bo_change
FROM screening
WHERE is_first <> is_final AND active AND op_date = snapshot_date AND pos_cinema IS NOT NULL
GROUP BY ALL
