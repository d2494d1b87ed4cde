WITH observation AS (
    SELECT pos_cinema, film, op_date, (op_date - snapshot_date)::INT AS lead_days, sum(bo) AS presold
    FROM tracked
    WHERE is_final AND pos_cinema IS NOT NULL AND film IS NOT NULL AND snapshot_date < op_date
      AND op_date < today AND op_date IN (SELECT snapshot_date FROM export)
    GROUP BY ALL
),
final_sale AS (SELECT pos_cinema, film, op_date, sum(bo) AS sold FROM outcome GROUP BY ALL)
SELECT pos_cinema, film, lead_days, count(*) AS dates,
       coalesce(sum(presold), 0)::DECIMAL(28, 2) AS presold_bo, coalesce(sum(sold), 0)::DECIMAL(28, 2) AS final_bo,
       coalesce(sum(presold), 0) / nullif(sum(sold), 0) AS presold_ratio
FROM observation LEFT JOIN final_sale USING (pos_cinema, film, op_date)
GROUP BY ALL
