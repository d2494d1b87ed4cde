SELECT DISTINCT keyword, op_date, city, film
FROM (SELECT unnest(['TiDe', '陶雀', '%', '_']) AS keyword, op_date, city, film FROM reported)
WHERE city IS NOT NULL AND contains(lower(film), lower(keyword))
