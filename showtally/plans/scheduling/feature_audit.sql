WITH known AS (SELECT format AS entry FROM format_tag UNION SELECT language FROM soundtrack),
on_sale AS (
    SELECT *, (SELECT list(entry) FROM known) AS known_entries, [
        regexp_replace(piece, '^[\x09-\x0D\p{Z}]+|[\x09-\x0D\p{Z}]+$', '', 'g')
        FOR piece IN string_split(coalesce(film_feature, 'nan'), '|')
    ] AS pieces
    FROM screening WHERE is_newest AND session_status = 'open'
)
SELECT op_date, pos_cinema,
       CASE WHEN operating THEN film_center END AS film_center, CASE WHEN operating THEN city END AS city,
       CASE WHEN operating THEN cinema END AS cinema,
       hall, film_raw AS film, strftime(session_ts, '%H:%M:%S') AS session_time, session_status, people, seats, bo,
       CASE WHEN seats = 0 THEN 0 ELSE round_even(people / seats * 100 * 100, 0) / 100 END AS occupancy, film_feature,
       len([p FOR p IN pieces IF contains(coalesce(format, 'nan'), p) OR p IN known_entries])::INT AS feature_count
FROM on_sale
WHERE feature_count <> 2
