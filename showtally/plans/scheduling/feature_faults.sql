WITH piece AS (
    SELECT entry_no, pos_cinema, film_raw, string_split(format, ',') AS title_formats,
           regexp_replace(unnest(string_split(features, '|')), '^[\x09-\x0D\p{Z}]+|[\x09-\x0D\p{Z}]+$', '', 'g') AS word
    FROM (
        SELECT *, row_number() OVER () AS entry_no, coalesce(film_feature, '') AS features
        FROM screening WHERE is_newest AND session_status = 'open'
    )
),
counted AS (
    SELECT entry_no, pos_cinema, film_raw, count(DISTINCT single) AS formats, count(DISTINCT language) AS languages,
           bool_or(single NOT IN title_formats) AS contradicts
    FROM piece
    LEFT JOIN (SELECT unnest(string_split(format, ',')) AS single FROM format_tag) ON single = word
    LEFT JOIN soundtrack ON language = word
    GROUP BY ALL
)
SELECT pos_cinema, film_raw, fault, count(*) AS session
FROM (
    SELECT *, unnest([
        CASE WHEN formats = 0 THEN 'no_format' WHEN formats > 1 THEN 'several_formats' END,
        CASE WHEN contradicts THEN 'format_contradicts_title' END,
        CASE WHEN languages = 0 THEN 'no_language' WHEN languages > 1 THEN 'several_languages' END
    ]) AS fault
    FROM counted
)
WHERE fault IS NOT NULL
GROUP BY ALL
