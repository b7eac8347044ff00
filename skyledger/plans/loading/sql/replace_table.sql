-- uses: flights
SELECT day_key, count(*) AS n_flights, sum(distance)::BIGINT AS total_distance, max(seq) AS last_seq
FROM flights
GROUP BY ALL
