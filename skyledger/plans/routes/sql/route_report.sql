-- uses: route_summary, most_used_model, airports
SELECT origin, dest, carrier, leaving.airport AS origin_airport, landing.airport AS dest_airport, carrier_name,
       carrier_rank, n_flights, avg_dep_delay, avg_arr_delay, route_avg_air_time, top_model
FROM route_summary
JOIN most_used_model USING (origin, dest, carrier, n_flights)
LEFT JOIN carriers USING (carrier)
LEFT JOIN airports AS leaving ON leaving.iata = origin
LEFT JOIN airports AS landing ON landing.iata = dest
