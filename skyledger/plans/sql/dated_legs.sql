-- The raw records that have a real date.
SELECT *, strftime(flight_date, '%Y%m%d') AS day_key, year * 100 + month AS ym
FROM (SELECT *, try(make_date(year, month, day)) AS flight_date FROM legs WHERE year BETWEEN 1000 AND 9999)
WHERE flight_date IS NOT NULL
