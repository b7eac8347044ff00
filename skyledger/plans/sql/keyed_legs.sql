-- The dated records that have a whole flight key.
-- uses: dated_legs
SELECT *, carrier || flight_num || origin || dest AS flight_id
FROM dated_legs
WHERE carrier IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
