-- uses: loaded_flight_lines
SELECT day_key, carrier, flight_num, origin, dest, dep_time, arr_time, tail_num, distance,
       year * 100 + month AS ym, carrier || flight_num || origin || dest AS flight_id
FROM loaded_flight_lines
