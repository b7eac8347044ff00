-- uses: loaded_flight_lines as earlier, remaining_records as legs, keyed_legs, route_summary
WITH later AS (
    SELECT * FROM keyed_legs
    QUALIFY row_number() OVER (
        PARTITION BY day_key, carrier, flight_num, origin, dest ORDER BY file_name DESC, byte_offset DESC) = 1)
SELECT day_key, carrier, flight_num, origin, dest,
       CASE WHEN later.file_name IS NULL THEN 'removed'
            WHEN later.file_name = earlier.file_name THEN 'kept'
            ELSE 'restored' END AS outcome,
       later.dep_time, later.arr_time, later.tail_num, later.distance, n_flights, carrier_rank, route_avg_air_time
FROM earlier
LEFT JOIN later USING (day_key, carrier, flight_num, origin, dest)
LEFT JOIN route_summary USING (origin, dest, carrier)
