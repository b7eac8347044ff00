SELECT seq, carrier, flight_num, origin, dest, dep_time, arr_time, tail_num
FROM legs
WHERE year = 2007 AND month = 1 AND day = 1 AND flight_num = 2891
