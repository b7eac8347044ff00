-- uses: flights_by_id
SELECT day_key AS row_key, 'F' AS family, flight_id AS qualifier,
       to_json({DepTime: dep_time, ArrTime: arr_time, FlightNum: flight_num, Origin: origin, Dest: dest,
                TailNum: tail_num, Distance: distance})::TEXT AS document
FROM flights_by_id
