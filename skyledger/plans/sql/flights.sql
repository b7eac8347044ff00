-- The last record of each flight.
-- uses: keyed_legs
SELECT *
FROM keyed_legs
QUALIFY seq = max(seq) OVER (PARTITION BY day_key, carrier, flight_num, origin, dest)
