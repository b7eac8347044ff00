-- uses: carrier_frequency, most_used_aircraft
SELECT * FROM carrier_frequency LEFT JOIN most_used_aircraft USING (origin, dest, carrier)
