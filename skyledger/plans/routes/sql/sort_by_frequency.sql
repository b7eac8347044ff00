-- uses: carrier_frequency
SELECT * FROM carrier_frequency ORDER BY origin, dest, n_flights DESC, carrier
