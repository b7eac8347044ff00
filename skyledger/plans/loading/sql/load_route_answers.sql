-- uses: union_years as legs, route_summary, most_used_model
SELECT origin, dest, carrier, carrier_name, carrier_rank, n_flights, avg_dep_delay, avg_arr_delay, route_avg_air_time,
       top_model, top_model_flights
FROM route_summary
JOIN most_used_model USING (origin, dest, carrier, n_flights)
LEFT JOIN carriers USING (carrier)
