-- uses: carrier_avg_delays, route_avg_duration
SELECT * FROM carrier_avg_delays LEFT JOIN route_avg_duration USING (origin, dest)
