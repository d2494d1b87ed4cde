SELECT file_path, snapshot_date IS NOT NULL AS daily_file, good_header, count(*) FILTER (line_no > 1) AS data_lines,
       count(*) FILTER (verdict = 'wrong_width') AS wrong_width, count(*) FILTER (verdict = 'bad_time') AS bad_time,
       count(*) FILTER (verdict = 'bad_number') AS bad_number, count(*) FILTER (verdict = 'good') AS good_lines,
       daily_file AND good_header AND good_lines > 0 AND good_lines = data_lines AS clean
FROM csv_verdict
GROUP BY file_path, snapshot_date, good_header
