-- uses: flights
SELECT coalesce(day_key, ym::TEXT, year::TEXT, '') AS date_prefix,
       CASE len(date_prefix) WHEN 8 THEN 'day' WHEN 6 THEN 'month' WHEN 4 THEN 'year' ELSE 'all' END AS grain,
       count(*) AS n_flights, count(DISTINCT (origin, dest)) AS n_routes, sum(distance)::BIGINT AS total_distance,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM flights
GROUP BY ROLLUP (year, ym, day_key)
HAVING count(*) > 0
