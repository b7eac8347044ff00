-- uses: route_legs
SELECT origin, dest, avg(air_time) AS route_avg_air_time FROM route_legs GROUP BY ALL
