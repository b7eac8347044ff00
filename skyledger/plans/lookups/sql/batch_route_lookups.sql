-- uses: route_summary
SELECT DISTINCT request_id, carrier, carrier_rank, n_flights, avg_dep_delay, avg_arr_delay, route_avg_air_time
FROM lookup_requests JOIN route_summary USING (origin, dest)
WHERE kind = 'route'
