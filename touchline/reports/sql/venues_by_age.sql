SELECT name, city, year_opened
FROM venue
ORDER BY year_opened NULLS FIRST, name
