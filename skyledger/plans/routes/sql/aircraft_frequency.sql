-- uses: route_legs
SELECT origin, dest, carrier, tail_num, count(*) AS n_flights,
       (row_number() OVER (PARTITION BY origin, dest, carrier ORDER BY count(*) DESC, tail_num))::INT AS tail_rank
FROM route_legs
WHERE carrier IS NOT NULL AND tail_num IS NOT NULL
GROUP BY origin, dest, carrier, tail_num
