-- uses: carrier_avg_delays, carrier_frequency
SELECT * FROM carrier_avg_delays LEFT JOIN carrier_frequency USING (origin, dest, carrier)
