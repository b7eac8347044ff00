-- uses: accepted_flight_lines
SELECT day_key, carrier, flight_num, origin, dest, dep_time, arr_time, tail_num, distance, file_name, line_no
FROM accepted_flight_lines
WHERE line_no <= 10001
QUALIFY row_number() OVER (
    PARTITION BY day_key, carrier, flight_num, origin, dest ORDER BY file_name DESC, line_no DESC) = 1
