-- uses: aircraft_frequency
SELECT origin, dest, carrier, tail_num AS top_tail_num, n_flights AS top_tail_flights
FROM aircraft_frequency
WHERE tail_rank = 1
