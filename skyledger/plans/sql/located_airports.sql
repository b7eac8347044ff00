-- The airports with usable coordinates, in radians.
-- uses: airports
SELECT iata, radians(TRY_CAST(lat AS DOUBLE)) AS phi, radians(TRY_CAST(long AS DOUBLE)) AS theta
FROM airports
WHERE regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(lat AS DOUBLE)) <= 90
  AND regexp_full_match(long, '-?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(long AS DOUBLE)) <= 180
