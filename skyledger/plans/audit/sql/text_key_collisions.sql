-- uses: route_legs
SELECT origin, dest, origin || dest AS route_key, count(*) AS n_records,
       (count(*) OVER (PARTITION BY origin || dest))::INT AS n_pairs
FROM route_legs
GROUP BY origin, dest
QUALIFY n_pairs > 1
