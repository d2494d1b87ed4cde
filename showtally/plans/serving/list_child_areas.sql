SELECT * FROM (
    SELECT 'center' AS parent_level, film_center AS parent, city AS child FROM venue
    UNION SELECT 'city', city, cinema FROM venue WHERE op_status = 1
)
WHERE parent IS NOT NULL AND child IS NOT NULL
