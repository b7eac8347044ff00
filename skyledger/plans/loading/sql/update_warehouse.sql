-- uses: load_routes, load_flights
SELECT load_routes.*, count(day_key) AS n_stored, sum(arr_time)::BIGINT AS arr_time_total
FROM load_routes LEFT JOIN load_flights USING (origin, dest, carrier)
GROUP BY ALL
