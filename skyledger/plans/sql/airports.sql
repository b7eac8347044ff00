-- The last record of each airport code.
-- uses: strip_fields
SELECT * EXCLUDE (seq)
FROM strip_fields
WHERE iata <> ''
QUALIFY seq = max(seq) OVER (PARTITION BY iata)
