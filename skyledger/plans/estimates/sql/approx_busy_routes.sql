-- uses: route_legs
SELECT origin, dest, count(*) AS approx_flights, (sum(count(*)) OVER ())::BIGINT AS total_flights
FROM route_legs
GROUP BY origin, dest
QUALIFY approx_flights * 500 >= total_flights
