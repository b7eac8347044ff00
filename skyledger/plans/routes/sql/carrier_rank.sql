-- uses: carrier_frequency
SELECT *, (row_number() OVER (PARTITION BY origin, dest ORDER BY n_flights DESC, carrier))::INT AS carrier_rank
FROM carrier_frequency
