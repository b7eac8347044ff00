-- uses: flown_flights
SELECT seq, lag(seq) OVER aircraft AS previous_seq, tail_num, origin,
       date_diff('minute', lag(arrives) OVER aircraft, departs) AS ground_minutes,
       lag(dest) OVER aircraft = origin AS same_airport
FROM flown_flights
WHERE tail_num IS NOT NULL
WINDOW aircraft AS (PARTITION BY tail_num ORDER BY departs, seq)
QUALIFY previous_seq IS NOT NULL
