-- uses: route_legs, carrier_rank as ranks
WITH routes AS (SELECT origin, dest, count(*) AS n, avg(air_time) AS route_avg_air_time FROM route_legs GROUP BY ALL),
leaders AS (SELECT origin, dest, carrier AS top_carrier FROM ranks WHERE carrier_rank = 1)
SELECT DISTINCT request_id, origin, dest, coalesce(n, 0) AS n_flights, top_carrier, route_avg_air_time
FROM lookup_requests LEFT JOIN routes USING (origin, dest) LEFT JOIN leaders USING (origin, dest)
WHERE kind = 'route'
