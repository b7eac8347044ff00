-- uses: keyed_legs
WITH marked AS (SELECT *, received_at >= TIMESTAMP '2008-01-01' AS delivered FROM keyed_legs)
SELECT day_key, carrier, flight_num, origin, dest, dep_time, arr_time, tail_num, distance, seq,
       CASE WHEN NOT delivered THEN 'kept' WHEN bool_and(delivered) OVER flight THEN 'inserted' ELSE 'updated' END
           AS outcome
FROM marked
WINDOW flight AS (PARTITION BY day_key, carrier, flight_num, origin, dest)
QUALIFY row_number() OVER (flight ORDER BY delivered DESC, seq DESC) = 1
