-- uses: flights
SELECT day_key, carrier, flight_num, origin, dest, dep_time, arr_time, tail_num, distance, flight_id,
       row_number() OVER (ORDER BY flight_id, seq) AS scan_pos
FROM flights
WHERE day_key = '20070102'
ORDER BY scan_pos
