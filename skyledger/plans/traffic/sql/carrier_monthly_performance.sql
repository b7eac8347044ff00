-- uses: flights
SELECT carrier, ym, carrier_name, count(*) AS n_flights, count(*) FILTER (cancelled = 1) AS n_cancelled,
       count(*) FILTER (arr_delay < 15) / nullif(count(arr_delay), 0) AS on_time_share,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
       count(DISTINCT (origin, dest)) AS n_routes, count(DISTINCT tail_num) AS n_aircraft
FROM flights LEFT JOIN carriers USING (carrier)
GROUP BY ALL
