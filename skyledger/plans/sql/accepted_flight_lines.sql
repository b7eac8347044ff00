-- The well-formed flight lines that have a real date and a whole key.
-- uses: parsed_flight_lines
SELECT *, printf('%04d%02d%02d', year, month, day) AS day_key
FROM parsed_flight_lines
WHERE well_formed AND year BETWEEN 1000 AND 9999 AND try(make_date(year, month, day)) IS NOT NULL
  AND carrier IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
