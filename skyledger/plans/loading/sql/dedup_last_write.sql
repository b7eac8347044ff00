-- uses: flights
SELECT day_key, carrier, flight_num, origin, dest, dep_time, arr_time, tail_num, distance, seq FROM flights
