-- Each flight as an entry of its day's wide row.
-- uses: flights_by_id
SELECT day_key, row_number() OVER (PARTITION BY day_key ORDER BY flight_id) AS place,
       struct_pack(flight_id, dep_time, arr_time, flight_num, origin, dest, tail_num, distance) AS entry
FROM flights_by_id
