-- uses: route_legs
SELECT origin, dest, carrier, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM route_legs
WHERE carrier IS NOT NULL
GROUP BY ALL
