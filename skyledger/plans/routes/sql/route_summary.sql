-- uses: carrier_rank, carrier_avg_delays, most_used_aircraft, route_avg_duration
SELECT origin, dest, carrier, ranks.carrier_rank, n_flights, avg_dep_delay, avg_arr_delay,
       top_tail_num, top_tail_flights, route_avg_air_time
FROM carrier_rank AS ranks
JOIN carrier_avg_delays USING (origin, dest, carrier)
JOIN route_avg_duration USING (origin, dest)
LEFT JOIN most_used_aircraft USING (origin, dest, carrier)
