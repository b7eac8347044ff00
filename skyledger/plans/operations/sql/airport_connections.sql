-- uses: flown_flights
SELECT inbound.dest AS iata, inbound.day_key,
       count(DISTINCT inbound.seq) AS n_arrivals,
       count(onward.seq) AS n_connections,
       count(*) FILTER (onward.carrier = inbound.carrier) AS n_same_carrier
FROM flown_flights AS inbound
LEFT JOIN flown_flights AS onward
    ON onward.origin = inbound.dest
    AND onward.departs BETWEEN inbound.arrives + INTERVAL 30 MINUTE AND inbound.arrives + INTERVAL 180 MINUTE
GROUP BY ALL
