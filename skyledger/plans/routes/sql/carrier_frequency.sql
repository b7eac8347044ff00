-- uses: route_legs
SELECT origin, dest, carrier, count(*) AS n_flights FROM route_legs WHERE carrier IS NOT NULL GROUP BY ALL
