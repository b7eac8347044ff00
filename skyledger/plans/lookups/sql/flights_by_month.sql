-- uses: flights
SELECT day_key, carrier, flight_num, origin, dest, dep_time, arr_time, tail_num, distance, flight_id
FROM flights
WHERE day_key LIKE '200804%'
