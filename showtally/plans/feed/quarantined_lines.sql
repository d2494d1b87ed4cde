SELECT file_path, line_no, line, snapshot_date,
       CASE WHEN snapshot_date IS NULL THEN 'not_daily_file' ELSE verdict END AS reason
FROM csv_verdict
WHERE line_no > 1 AND reason <> 'good'
