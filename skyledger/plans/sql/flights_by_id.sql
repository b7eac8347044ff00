-- The last record of each day and flight ID.
-- uses: keyed_legs
SELECT *
FROM keyed_legs
QUALIFY seq = max(seq) OVER (PARTITION BY day_key, flight_id)
