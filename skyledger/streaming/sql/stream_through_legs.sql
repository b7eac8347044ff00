-- uses: keyed_legs
SELECT inbound.seq AS first_seq, onward.seq AS second_seq, day_key, carrier, flight_num,
       inbound.origin, inbound.dest AS via, onward.dest,
       (onward.dep_time // 100 - inbound.arr_time // 100) * 60 + onward.dep_time % 100 - inbound.arr_time % 100
           AS stop_minutes
FROM keyed_legs AS inbound JOIN keyed_legs AS onward USING (day_key, carrier, flight_num)
WHERE inbound.seq <> onward.seq AND inbound.dest = onward.origin AND inbound.arr_time < onward.dep_time
  AND inbound.arr_time BETWEEN 0 AND 2400 AND inbound.arr_time % 100 < 60
  AND onward.dep_time BETWEEN 0 AND 2400 AND onward.dep_time % 100 < 60
