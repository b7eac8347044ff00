-- uses: carrier_frequency
WITH shares AS (SELECT *, n_flights / sum(n_flights) OVER (PARTITION BY origin, dest) AS share FROM carrier_frequency)
SELECT origin, dest, sum(n_flights)::BIGINT AS n_flights, count(*)::INT AS n_carriers,
       first(carrier ORDER BY share DESC, carrier) AS top_carrier,
       max(share) AS top_share, sum(share * share) AS concentration
FROM shares
GROUP BY ALL
