-- uses: carrier_rank
SELECT origin, dest, carrier, carrier_name, n_flights, ranks.carrier_rank
FROM carrier_rank AS ranks LEFT JOIN carriers USING (carrier)
