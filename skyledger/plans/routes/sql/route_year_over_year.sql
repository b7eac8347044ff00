-- uses: flights
SELECT origin, dest,
       count(*) FILTER (year = 2007) AS flights_2007,
       count(*) FILTER (year = 2008) AS flights_2008,
       CASE WHEN flights_2007 = 0 THEN 'opened' WHEN flights_2008 = 0 THEN 'closed' ELSE 'continued' END AS status,
       avg(arr_delay) FILTER (year = 2007) AS avg_arr_delay_2007,
       avg(arr_delay) FILTER (year = 2008) AS avg_arr_delay_2008
FROM flights
WHERE year IN (2007, 2008)
  AND month IN (SELECT month FROM flights WHERE year = 2007 INTERSECT SELECT month FROM flights WHERE year = 2008)
GROUP BY origin, dest
